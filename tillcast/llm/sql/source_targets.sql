-- uses: lower_cased_documents
-- Sources are capped in the order of their size per weight. The level is the highest that any such prefix leaves.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS size FROM lower_cased_documents
), weighted AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    SELECT *, (1.5::DOUBLE * sum(source_size) OVER () - 2 * (sum(source_size) OVER so_far - source_size))
        / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM weighted
    WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
), targets AS (
    SELECT source, source_size, least(2 * source_size, weight * max(level) OVER ()) AS target FROM levels
)
SELECT doc_id, size, source_size, target FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
