"""DuckDB SQL reference queries for the audit jobs."""

_LINKS = """(
    FROM (SELECT *, unnest(list_distinct(outputs)) AS dst
          FROM (SELECT *, unnest(list_distinct(inputs)) AS src FROM (SELECT DISTINCT * FROM lineage_log)))
    WHERE src IS NOT NULL AND dst IS NOT NULL)"""

LINEAGE_DATASET_EDGES = f"""
SELECT src AS input_dataset, dst AS output_dataset, agent, count(*) AS entries,
    count(*) FILTER (status = 'failed') AS failed_entries, count(DISTINCT run_id) AS runs,
    min(logged_at) AS first_at, max(logged_at) AS last_at
FROM {_LINKS} GROUP BY 1, 2, 3
"""

STALE_DATASETS = """
WITH latest AS (
    FROM (SELECT unnest(outputs) AS dataset, logged_at, inputs FROM lineage_log
          WHERE status IN ('success', 'partial'))
    WHERE dataset IS NOT NULL QUALIFY logged_at = max(logged_at) OVER (PARTITION BY dataset)
), written AS (
    SELECT DISTINCT dataset, logged_at AS last_written_at FROM latest
), reads AS (
    SELECT DISTINCT * FROM (SELECT dataset, unnest(inputs) AS input FROM latest) WHERE input <> dataset
)
SELECT own.dataset, own.last_written_at, count(input) AS input_count,
    count(*) FILTER (upstream.last_written_at > own.last_written_at) AS newer_inputs, newer_inputs > 0 AS is_stale
FROM written own LEFT JOIN reads ON reads.dataset = own.dataset
LEFT JOIN written upstream ON upstream.dataset = input GROUP BY 1, 2
"""

LINEAGE_DOWNSTREAM_IMPACT = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT src, dst FROM {_LINKS} WHERE status IN ('success', 'partial')
), reached(src, dst, hops) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM links
    UNION ALL
    SELECT DISTINCT reached.src, links.dst, hops + 1 FROM reached JOIN links ON links.src = reached.dst
    WHERE NOT EXISTS (FROM recurring.reached known WHERE known.src = reached.src AND known.dst = links.dst)
)
SELECT src AS dataset, dst AS downstream_dataset, hops FROM reached WHERE src <> dst
"""

UNMASKED_DATA_TRACE = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT src, dst FROM {_LINKS} WHERE agent <> 'governance' AND NOT ends_with(dst, '/customer_data.csv')
), reached(dataset, hops, origin) USING KEY (dataset) AS (
    SELECT dst, 1, min(src) FROM links WHERE ends_with(src, '/customer_data.csv') GROUP BY dst
    UNION ALL
    SELECT dst, min(hops) + 1, min(origin) FROM reached JOIN links ON src = dataset
    WHERE dst NOT IN (SELECT dataset FROM recurring.reached) GROUP BY dst
)
SELECT * FROM reached
"""

RUN_MANIFESTS = """
SELECT run_id, min(logged_at) AS run_ts, max(logged_at) AS end_ts,
    count(*) FILTER (status IN ('success', 'failed')) AS total_steps,
    count(*) FILTER (status = 'failed') AS failed_steps,
    coalesce(string_agg(DISTINCT step_name, ',' ORDER BY step_name) FILTER (status = 'failed'), '')
        AS failed_step_names,
    coalesce(sum(elapsed_s) FILTER (status IN ('success', 'failed') AND NOT isnan(elapsed_s)), 0)
        AS total_elapsed_s
FROM (SELECT DISTINCT * FROM step_log) GROUP BY 1
"""

STAGE_METRICS_HISTORY = """
WITH documents AS MATERIALIZED (
    SELECT *, try_cast(metrics AS JSON) AS document FROM (SELECT DISTINCT * FROM step_log)
), members AS MATERIALIZED (
    SELECT *, unnest(json_keys(document)) AS metric, unnest(json_extract(document, '$.*')) AS member
    FROM documents
    WHERE json_type(document) = 'OBJECT' AND len(json_keys(document)) = list_unique(json_keys(document))
)
SELECT logged_at::DATE AS log_date, agent, step_name, metric, count(*) AS observations,
    min(member::DOUBLE) AS min_value, max(member::DOUBLE) AS max_value, avg(member::DOUBLE) AS avg_value
FROM members WHERE json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') GROUP BY 1, 2, 3, 4
"""
