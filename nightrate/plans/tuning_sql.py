"""DuckDB reference query for the grid expansion in `tuning`."""

GRID_CANDIDATES = """
    WITH families(family_no, family, first_name, second_name, second_default) AS (
        VALUES (1, 'linear', 'penalty', 'l1_share', 0),
               (2, 'glm', 'penalty', NULL, NULL),
               (3, 'tree', 'min_gain', 'max_depth', 5)
    ), lists AS (
        SELECT grid_name, family_no, family,
               coalesce(arg_max(param_values, entry_id) FILTER (param_name = first_name), [0]) AS firsts,
               coalesce(arg_max(param_values, entry_id) FILTER (param_name = second_name), [second_default]) AS seconds
        FROM tuning_grids JOIN families ON coalesce(model_family, family) = family
        GROUP BY grid_name, family_no, family, second_default
    ), combinations AS (
        SELECT *, unnest(seconds) AS b, generate_subscripts(seconds, 1) AS b_no
        FROM (SELECT *, unnest(firsts) AS a, generate_subscripts(firsts, 1) AS a_no FROM lists)
    )
    SELECT grid_name,
           row_number() OVER (PARTITION BY grid_name ORDER BY family_no, a_no, b_no)::integer AS candidate_no,
           family AS model_family,
           CASE WHEN family <> 'tree' THEN a END AS penalty,
           CASE WHEN family = 'linear' THEN b END AS l1_share,
           CASE WHEN family = 'tree' THEN a END AS min_gain,
           CASE WHEN family = 'tree' THEN b END AS max_depth,
           (isfinite(a) AND a >= 0 AND CASE family
               WHEN 'linear' THEN b BETWEEN 0 AND 1
               WHEN 'tree' THEN b BETWEEN 0 AND 30 AND b = floor(b)
               ELSE true
           END) IS TRUE AS is_valid
    FROM combinations
"""
