SELECT
    g.folder, g.link_role,
    count(partner) AS total_rows,
    count(*) FILTER (partner <> '') AS matched_rows,
    (
        SELECT count(*) FROM distinct_links l
        WHERE l.folder = g.folder AND l.link_role = g.link_role
    ) AS link_rows
FROM (SELECT folder, unnest(['BP', 'PY', 'ZY']) AS link_role FROM org_groups) g
LEFT JOIN attachment_steps USING (folder, link_role)
GROUP BY g.folder, g.link_role
