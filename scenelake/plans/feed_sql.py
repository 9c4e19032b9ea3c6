"""DuckDB reference queries for the feed plans."""

from scenelake.plans.shared_sql import ENTRIES_CTE, PAGES_CTE, offers_cte

FEED_PARSE = f"""
WITH {ENTRIES_CTE}
SELECT page_id, entry_index, query_day, uuid, title, ingestion_date FROM entries"""

FEED_PAGE_TRIAGE = f"""
WITH {ENTRIES_CTE}
SELECT page_id, verdict, total AS total_results, coalesce(len(items), 0) AS item_count,
       coalesce(len(items), 0) - (SELECT count(*) FROM entries e WHERE e.page_id = p.page_id) AS broken_items
FROM judged_pages p LEFT JOIN usable USING (page_id)"""

FEED_PAGE_PLAN = f"""
WITH {PAGES_CTE},
totals AS (SELECT read_id, query_day, max(total) AS total FROM usable GROUP BY ALL),
requests AS (SELECT *, unnest(range(0, total, 30))::INT AS start_offset FROM totals)
SELECT read_id, query_day, start_offset, least(30, total - start_offset)::INT AS expected_items,
       EXISTS (SELECT 1 FROM usable u
               WHERE (u.read_id, u.query_day, u.start_offset) = (r.read_id, r.query_day, r.start_offset)) AS answered
FROM requests r"""

_DEFAULT_SEARCH = """'(platformname:S2) AND (processinglevel:Level-1C) AND ingestiondate:['
    || query_day || 'T00:00:00Z TO ' || (query_day + 1) || 'T00:00:00Z]'
    || ' AND NOT(filename:*T??A*) AND NOT(filename:*T??B*) AND NOT(filename:*T??C*)'
    || ' AND NOT((filename:*T??E*) AND NOT(filename:*T23E*) AND NOT(filename:*T26E*))'"""

# Gaps and islands: list every missing item offset, then split each contiguous range into pages.
FEED_MISSING_PAGES = f"""
WITH {PAGES_CTE},
sized AS (
    SELECT *, if(entry_type = 'OBJECT', 1, json_array_length(doc, '$.feed.entry'))::BIGINT AS listed
    FROM judged_pages WHERE verdict IN ('USABLE', 'NO_RESULTS')),
totals AS (
    SELECT read_id, query_day, max(CASE WHEN regexp_full_match(total_text, '[0-9]{{1,9}}') THEN total_text::BIGINT
                                        WHEN listed > 0 THEN start_offset + listed END) AS total
    FROM sized GROUP BY ALL),
lacking AS (
    SELECT read_id, query_day, unnest(range(total)) AS item FROM totals
    EXCEPT SELECT read_id, query_day, unnest(range(start_offset, start_offset + len(items))) FROM usable),
runs AS (SELECT *, item - row_number() OVER (PARTITION BY read_id, query_day ORDER BY item) AS run FROM lacking),
paged AS (SELECT *, (item - min(item) OVER (PARTITION BY read_id, query_day, run)) // 30 AS page FROM runs),
requests AS (
    SELECT read_id, query_day, min(item)::INT AS start_offset, count(*)::INT AS missing_items
    FROM paged GROUP BY read_id, query_day, run, page
    UNION ALL
    SELECT read_id, query_day, 0, NULL FROM judged_pages
    GROUP BY read_id, query_day HAVING bool_and(verdict IN ('REFUSED', 'BAD_BODY')))
SELECT *, 'https://hub.example/search?format=json&orderby=ingestiondate+asc&rows=30&start=' || start_offset || '&q='
          || replace(replace(url_encode({_DEFAULT_SEARCH}), '%20', '+'), '%2A', '*') AS search_link
FROM requests"""

FEED_COMPLETENESS = f"""
WITH {PAGES_CTE},
counted AS (
    SELECT * FROM usable QUALIFY page_id = min(page_id) OVER (PARTITION BY read_id, query_day, start_offset))
SELECT read_id, query_day, count(page_id) AS page_count, coalesce(sum(len(items)), 0)::BIGINT AS fetched_items,
       max(total) AS total_results, sum(len(items)) >= max(total) AS complete
FROM (SELECT DISTINCT read_id, query_day FROM feed_page) LEFT JOIN counted USING (read_id, query_day)
GROUP BY read_id, query_day"""

FEED_PAGE_WALK = f"""
WITH RECURSIVE {ENTRIES_CTE},
steps AS MATERIALIZED (
    SELECT read_id, query_day, page_id, start_offset, start_offset + len(items) AS next_offset, total FROM usable
    WHERE len(items) > 0 QUALIFY page_id = min(page_id) OVER (PARTITION BY read_id, query_day, start_offset)),
walk AS (
    SELECT * FROM steps WHERE start_offset = 0
    UNION ALL
    SELECT s.* FROM walk w JOIN steps s
      ON s.read_id = w.read_id AND s.query_day = w.query_day AND s.start_offset = w.next_offset
    WHERE w.next_offset < w.total)
SELECT read_id, query_day,
       CASE WHEN count(page_id) = 0 THEN 'EMPTY' WHEN bool_or(next_offset >= total) THEN 'COMPLETE'
            ELSE 'BROKEN' END AS ending,
       count(DISTINCT page_id) AS pages_walked, coalesce(max(next_offset), 0) AS next_offset,
       count(DISTINCT uuid) AS distinct_uuids
FROM (SELECT DISTINCT read_id, query_day FROM feed_page)
LEFT JOIN walk USING (read_id, query_day) LEFT JOIN (SELECT page_id, uuid FROM entries) USING (page_id)
GROUP BY read_id, query_day"""

FEED_UNION_DEDUPE = f"""
WITH {ENTRIES_CTE}
SELECT uuid, query_day, page_id, title, ingestion_date, count(*) OVER (PARTITION BY uuid) AS listings,
       count(DISTINCT query_day) OVER (PARTITION BY uuid) AS days_listed
FROM entries QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY query_day, page_id, entry_index) = 1"""

FEED_FIRST_SEEN_LAG = f"""
WITH {ENTRIES_CTE},
seen AS (SELECT query_day, uuid, (min(fetched_at)::DATE - query_day)::INT AS lag_days FROM entries GROUP BY 1, 2),
shares AS (SELECT *, cume_dist() OVER (PARTITION BY query_day ORDER BY lag_days) AS seen_share FROM seen)
SELECT query_day, lag_days, count(*) AS granules, seen_share FROM shares GROUP BY ALL"""

FEED_CATALOGUE_DRIFT = f"""
WITH {ENTRIES_CTE},
latest AS (SELECT DISTINCT ON (uuid) * FROM entries ORDER BY uuid, page_id DESC, entry_index DESC)
SELECT uuid, CASE WHEN e.title IS NULL THEN 'NEVER_LISTED' WHEN p.title IS NULL THEN 'WITHDRAWN'
                  WHEN e.title <> p.title THEN 'TITLE_DIFFERS' ELSE 'TIME_DIFFERS' END AS finding,
       e.title AS feed_title, p.title AS catalogue_title, ingestion_date AS feed_time, ingested_at AS catalogue_time
FROM latest e FULL JOIN catalogue_product p USING (uuid)
WHERE e.title IS DISTINCT FROM p.title OR ingestion_date IS DISTINCT FROM ingested_at"""

# The exact counts that approx_distinct_granules estimates.
DISTINCT_GRANULES = rf"""
WITH {ENTRIES_CTE}
SELECT query_day, count(*) AS listings, count(DISTINCT uuid) AS granules,
       count(DISTINCT nullif(regexp_extract(title, '_T(\d\d[A-Z]{{3}})_', 1), '')) AS tiles,
       (SELECT count(DISTINCT s.uuid) FROM entries s WHERE e.query_day - s.query_day BETWEEN 0 AND 15) AS sweep_granules
FROM entries e GROUP BY query_day"""

# The exact membership check that known_granule_prefilter approximates.
KNOWN_GRANULES = f"""
WITH {ENTRIES_CTE}
SELECT DISTINCT uuid, uuid IN (SELECT uuid FROM granule) AS is_known FROM entries"""

ADMISSION_DECISIONS = f"""
WITH {offers_cte()}
SELECT uuid, query_day, stored_status, decision, if(decision = 'INSERT', 'INSERT', 'RETRY') AS repeat_decision,
       coalesce(stored_status IN ('NOT_STARTED', 'DOWNLOADING'), false) AS stuck
FROM offers"""

ADMISSION_BUDGET = f"""
WITH {offers_cte()}
SELECT uuid, query_day, ingestion_date, decision,
       (row_number() OVER (PARTITION BY query_day ORDER BY ingestion_date, uuid))::INT AS fetch_rank
FROM offers WHERE decision <> 'SKIP' QUALIFY fetch_rank <= 100"""
