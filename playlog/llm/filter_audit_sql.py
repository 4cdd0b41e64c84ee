"""DuckDB reference SQL for the audit of the five quality filters under every ordering."""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
chains(filter_order) AS (
    SELECT letter FROM letters
    UNION ALL
    SELECT filter_order || letter FROM chains, letters WHERE NOT contains(filter_order, letter)),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts),
walked AS (
    SELECT part, filter_order, step, filter_order[step] AS letter, fails,
        contains(fails, letter) AS fails_here,
        translate(fails, filter_order[:step - 1], '') != fails AS gone,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM judged, chains, range(1, 6) AS steps(step)
    WHERE length(filter_order) = 5)
SELECT part, filter_order, step::INT AS step,
    count(*) FILTER (NOT gone AND NOT fails_here) AS kept,
    count(*) FILTER (NOT gone AND fails_here) AS removed,
    count(*) FILTER (gone AND fails_here) AS redundant,
    count(*) FILTER (fails = letter) AS unique_fails,
    count(*) FILTER (NOT gone AND fails_here AND is_good) AS good_lost,
    count(*) FILTER (NOT gone AND fails_here AND is_toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
    letter AS "filter"
FROM walked
GROUP BY part, filter_order, step, letter
"""
