"""Synthetic training data for a corpus that has no manually reviewed findings yet.

Random credentials in common formats, and similar-looking hard negatives, are injected into excerpts
from the corpus. All values are generated here and none is a real credential. A model trained on
this data only learns these formats, so add reviewed findings as they become available.
"""

import base64
import string
import uuid
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.llm.documents import select_id_and_text
from tieout.llm.secrets.candidates import (
    Finding,
    find_base_spans,
    find_candidate_spans,
    extract_findings,
)
from tieout.llm.texts import Texts

EXCERPT_CHARS = 120
LABEL_FIELDS = {"is_secret": pa.bool_(), "is_candidate": pa.bool_()}
SCHEMA = pa.schema(dict.fromkeys(Finding._fields, pa.string()) | LABEL_FIELDS)

LETTERS_AND_DIGITS = string.ascii_letters + string.digits
HEX_DIGITS = "0123456789abcdef"
# API key prefixes used by popular services.
KEY_PREFIXES = (
    "ghp_ gho_ glpat- sk- sk_live_ rk_live_ xoxb- xoxp- AIza hf_ npm_ pypi- SG.".split()
)
SECRET_NAMES = """password passwd pwd pass passphrase secret client_secret secret_key token
auth_token access_token api_key apikey access_key private_key key auth credential db_pass""".split()
NON_SECRET_NAMES = """id request_id trace_id order commit revision checksum sha256 etag version build
name user host path file url date class model colour serial reference invoice timeout""".split()
COMMON_WORDS = """data user file main test config server client index report summer winter dragon
admin model value string buffer reader handler request update image node blue green""".split()
ASSIGNMENT_TEMPLATES = [
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "{} = '{}'",
    "--{}={}",
    "{} is {}",
]


def generate_synthetic_findings(
    docs: DataFrame, n_seeds: int = 15_000, seed: int = 0
) -> DataFrame:
    """Generate about `n_seeds` labelled findings for `train_secret_model`, half of them secrets.

    Excerpts come from a hash-based sample of at most `n_seeds` documents, which bounds the size of
    the broadcast. Values with no matching excerpt are generated without corpus context.
    """
    docs = select_id_and_text(docs)
    n_docs = max(1, docs.count())
    n_excerpts = min(n_docs, n_seeds)
    doc_hash = xxhash64("doc_id", lit(seed))
    start = 1 + pmod(doc_hash, greatest(length("text") - EXCERPT_CHARS, lit(1)))
    excerpts = (
        docs.withColumn("slot", pmod(doc_hash, lit(n_docs)))
        .where(col("slot") < n_excerpts)
        .groupBy("slot")
        .agg(
            F.min(substr("text", start.cast("int"), lit(EXCERPT_CHARS))).alias(
                "excerpt"
            )
        )
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = zip(
                batch["id"].to_pylist(), Texts.of(batch["excerpt"]).to_strings()
            )
            rows = [
                row
                for n, text in samples
                for row in _generate_labelled_findings(Random(f"{seed}/{n}"), text)
            ]
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return (
        docs.sparkSession.range(n_seeds)
        .withColumn("slot", col("id") % n_excerpts)
        .join(broadcast(excerpts), "slot", "left")
        .mapInArrow(generate_batches, from_arrow_schema(SCHEMA))
    )


def inject_synthetic_value(rng: Random, excerpt: str) -> tuple[Finding, bool]:
    """Insert a synthetic value into the excerpt and return `(finding, is_secret)`."""
    is_secret = rng.random() < 0.5
    words = COMMON_WORDS + [
        word for word in excerpt.split() if word.isascii() and word.isalpha()
    ]
    value = (_random_credential if is_secret else _random_hard_negative)(rng, words)
    prefix, suffix = _random_context_template(rng, is_secret, words).split("{}")
    insert_pos = rng.randint(0, len(excerpt))
    before = excerpt[:insert_pos] + rng.choice("  \n") + prefix
    return (
        Finding(before, value, suffix + rng.choice("  \n") + excerpt[insert_pos:]),
        is_secret,
    )


def _generate_labelled_findings(rng: Random, excerpt: str) -> Iterator[dict]:
    """Inject a value and yield labelled rows for the candidates that overlap it.

    A secret that the scan would miss entirely is yielded with `is_candidate` set to false.
    """
    injected, is_secret = inject_synthetic_value(rng, excerpt)
    text = "".join(injected)
    value_start = len(injected.before)
    # Base rule matches are always reported, regardless of the classifier's score.
    if not is_secret and find_base_spans(injected.value):
        return

    def overlaps_value(start: int, end: int) -> bool:
        return start < value_start + len(injected.value) and end > value_start

    candidates = [span for span in find_candidate_spans(text) if overlaps_value(*span)]
    for span in candidates:
        for finding in extract_findings(text, *span):
            yield {**finding._asdict(), "is_secret": is_secret, "is_candidate": True}
    if (
        is_secret
        and not candidates
        and not any(overlaps_value(*span[1:]) for span in find_base_spans(text))
    ):
        yield {**injected._asdict(), "is_secret": True, "is_candidate": False}


def _random_context_template(rng: Random, is_secret: bool, words: list[str]) -> str:
    """Return a random context template with a `{}` placeholder for the value."""
    draw = rng.random()
    if draw < 0.3:
        return rng.choice(["{}", "{}", "({})", '"{}"', "{},", "{}."])
    if draw < 0.4 and is_secret:
        user, host = rng.choices(words, k=2)
        scheme = rng.choice(["https", "postgres", "mysql", "redis", "amqp"])
        return rng.choice(
            ["Authorization: Bearer {}", f"{scheme}://{user}:{{}}@{host}.example"]
        )
    name = rng.choice(SECRET_NAMES if is_secret else NON_SECRET_NAMES)
    name = rng.choice(
        [name, name, name.upper(), name.title(), f"{rng.choice(words)}_{name}"]
    )
    return rng.choice(ASSIGNMENT_TEMPLATES).format(name, "{}")


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_credential(rng: Random, words: list[str]) -> str:
    url_safe = LETTERS_AND_DIGITS + "_-"
    generators = [
        lambda: _random_string(rng, LETTERS_AND_DIGITS, 16, 64),
        lambda: _random_string(rng, url_safe, 20, 64),
        lambda: base64.b64encode(rng.randbytes(rng.randint(15, 48))).decode(),
        lambda: rng.choice(KEY_PREFIXES)
        + _random_string(rng, LETTERS_AND_DIGITS, 20, 48),
        lambda: ".".join(
            prefix + _random_string(rng, url_safe, 16, 44)
            for prefix in ("eyJ", "eyJ", "")
        ),
        lambda: _random_string(
            rng, rng.choice([HEX_DIGITS, HEX_DIGITS.upper()]), 32, 64
        ),
        lambda: _random_string(rng, string.ascii_uppercase + string.digits, 20, 40),
        lambda: _random_string(rng, string.ascii_lowercase + string.digits, 24, 40),
        lambda: _random_string(rng, LETTERS_AND_DIGITS + "!#$%&*?", 10, 20),
        lambda: f"{rng.choice(words).title()}{rng.randint(1, 9999)}{rng.choice('!#$*?')}",
    ]
    return rng.choice(generators)()


def _random_hard_negative(rng: Random, words: list[str]) -> str:
    a, b, c = (word.lower() for word in rng.choices(words, k=3))
    x, y, z = (rng.randint(0, 59) for _ in range(3))
    generators = [
        lambda: str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        lambda: _random_string(rng, HEX_DIGITS, 7, 16),
        lambda: rng.choice([a, a.title()])
        + b.title()
        + c.title()
        + rng.choice(["", str(x)]),
        lambda: rng.choice([str.lower, str.upper])(
            rng.choice("_-").join([a, b, f"{c}{x}"])
        ),
        lambda: f"/{a}/{b}{x}/{c}.{rng.choice(['py', 'txt', 'json', 'html'])}",
        lambda: f"https://{a}{x}.example.com/{b}/{c}",
        lambda: rng.choice([str.lower, str.upper])(f"{a}.{x}@{b}{y % 10}.example.com"),
        lambda: f"{a}-v{x % 10}.{y}.{z}-{rng.choice(['rc1', 'beta2', 'x86_64', 'linux'])}",
        lambda: f"20{x:02}-{y % 12 + 1:02}-{z % 28 + 1:02}T{x % 24:02}:{y:02}:{z:02}Z",
        lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        lambda: f"{a[:3].upper()}{_random_string(rng, string.digits, 8, 14)}",
        lambda: f"org.{a}.{b}.{c.title()}{a.title()}",
        lambda: rng.choice(["${%s}", "<%s>", "$%s"]) % f"{a}_{b}".upper(),
        lambda: rng.choice(
            [f"{x}th", f"{a[:2]}{x}", f"{a[0].upper()}{x}", f"i{a.title()}"]
        ),
        lambda: _random_string(rng, string.digits, 6, 16) + rng.choice(["", a]),
    ]
    return rng.choice(generators)()
