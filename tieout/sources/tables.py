"""Schemas and readers for the input tables, each a Parquet file or folder `<table>.parquet`."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tieout.errors import InputError
from tieout.groups import OrgGroups
from tieout.session import run_concurrently
from tieout.storage.folders import Folder

SCHEMAS = {
    "master_rows": {
        "row_ord": "bigint",
        "folder": "string",
        "file_name": "string",
        "modified_at": "timestamp",
        "so": "string",
        "kunnr": "string",
        "name1": "string",
        "tax_number1": "string",
        "cgrp": "string",
        "grp4": "string",
        "search_term2": "string",
        "sdst": "string",
        "a7": "string",
        "orblk_a": "string",
        "orblk_b": "string",
    },
    "partner_links": {
        "kunnr": "string",
        "ktonr": "string",
        "folder": "string",
        "link_role": "string",
        "file_name": "string",
        "modified_at": "timestamp",
    },
    "exception_rows": {
        "row_ord": "bigint",
        "source_folder": "string",
        "so": "string",
        "kunnr": "string",
        "comment_om": "string",
    },
    "org_groups": {"folder": "string", "group_name": "string", "group_pos": "int"},
    "workbooks": {
        "file_id": "bigint",
        "delivery_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "modified_at": "timestamp",
        "file_bytes": "binary",
    },
    "file_stats": {
        "file_id": "bigint",
        "seen_at": "timestamp",
        "size_bytes": "bigint",
        "modified_at": "timestamp",
    },
    "sheet_headers": {
        "sheet_id": "bigint",
        "folder": "string",
        "kind": "string",
        "header_cells": "array<string>",
    },
    "sheet_rows": {"sheet_id": "bigint", "row_ord": "bigint", "cells": "array<string>"},
}
# Deliveries whose extracts are corrupt or in other file formats.
SCHEMAS["mixed_workbooks"] = SCHEMAS["workbooks"]

# Stored types that the Parquet reader can convert losslessly to the expected type.
COMPATIBLE_TYPES = {"int": "bigint", "timestamp_ntz": "timestamp"}


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())


def locate_table(spark: SparkSession, data_dir: str, table: str) -> Folder:
    """Return the file or folder of an input table, raising `InputError` if it does not exist."""
    location = Folder(spark, f"{data_dir}/{table}.parquet")
    if not location.exists():
        raise InputError(f"{location.path} does not exist")
    return location


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read exactly the declared columns of an input table; raise `InputError` on schema mismatch.

    A customer number stored as a numeric type has already lost digits, so it is rejected rather
    than cast. Partition values such as `folder=0381` are read as strings.
    """
    path = locate_table(spark, data_dir, table).path
    expected_types = SCHEMAS[table]
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    mismatched_columns = [
        column
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if not mismatched_columns:
        return df.select(*expected_types)

    sample_file = df.inputFiles()[0]
    schema_errors = [
        f"{column} should be {expected_types[column]} but is {actual_types.get(column, 'absent')}"
        for column in mismatched_columns
        if f"/{column}=" not in sample_file
        and COMPATIBLE_TYPES.get(actual_types.get(column)) != expected_types[column]
    ]
    if schema_errors:
        raise InputError(f"{path}: {'; '.join(schema_errors)}")
    return (
        spark.read.schema(get_schema_ddl(table)).parquet(path).select(*expected_types)
    )


def read_groups(spark: SparkSession, data_dir: str) -> OrgGroups:
    """Read the organization groups configured in a data directory."""
    return OrgGroups.from_table(read_table(spark, data_dir, "org_groups"))


class ExtractTables:
    """The extract tables in one data directory, each loaded lazily on first access.

    The table attributes can be overridden with DataFrames from another source. `failed_folders`
    then lists the folders whose files that source could not read.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.failed_folders: list[str] = []

    @cached_property
    def master_rows(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "master_rows")

    @cached_property
    def link_rows(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "partner_links")

    @cached_property
    def exception_rows(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "exception_rows")

    @cached_property
    def groups(self) -> OrgGroups:
        return read_groups(self.spark, self.data_dir)

    @property
    def folders(self) -> DataFrame:
        """One row per grouped folder, with its group."""
        return self.groups.table(self.spark)

    def validate(self, with_groups: bool = False) -> None:
        """Open the extract tables eagerly and concurrently to fail fast on a malformed one."""
        tables = ["master_rows", "link_rows", "exception_rows"]
        if with_groups:
            tables.append("groups")
        run_concurrently(
            self.spark, *(partial(getattr, self, table) for table in tables)
        )
