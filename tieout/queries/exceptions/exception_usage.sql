WITH matched AS (
    SELECT effective_so AS so, customer, in_scope, count(f.verdict) AS findings
    FROM effective_orgs
    JOIN org_groups USING (folder)
    JOIN scope_filter USING (folder, customer)
    LEFT JOIN excepted_findings f USING (folder, customer)
    GROUP BY folder, customer, effective_so, in_scope
)
SELECT
    so, customer,
    count(in_scope) AS matched_customers,
    coalesce(sum(findings), 0)::BIGINT AS hidden_findings,
    CASE WHEN matched_customers = 0 THEN 'unknown_customer'
         WHEN NOT bool_or(in_scope) THEN 'out_of_scope'
         WHEN hidden_findings = 0 THEN 'not_needed'
         ELSE 'needed' END AS usage_state
FROM exception_list
LEFT JOIN matched USING (so, customer)
GROUP BY so, customer
