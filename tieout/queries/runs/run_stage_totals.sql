UNPIVOT (
    SELECT sum(COLUMNS(* EXCLUDE (folder, after_joins, worst_fan_out)))::BIGINT
    FROM stage_funnel
)
ON COLUMNS(*) INTO NAME stage VALUE total_rows
