SELECT
    segment_name,
    spelling,
    translate(trim(spelling, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded,
    count(*) AS row_count,
    first_value(spelling) OVER (PARTITION BY segment_name, folded ORDER BY row_count DESC, spelling) AS usual_spelling
FROM (UNPIVOT weekly_sellout ON COLUMNS('_seg') INTO NAME segment_name VALUE spelling)
GROUP BY segment_name, spelling
QUALIFY count(*) OVER (PARTITION BY segment_name, folded) > 1
