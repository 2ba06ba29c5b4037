"""DuckDB SQL equivalents of queries in `tercet.plans.pages`.

SQL cannot decode HTML entities, so the queries that read page text are instead tested against a
reference parser written in Python.
"""

EXAMPLES = """
SELECT DISTINCT webpage_id, tag FROM page_tags SEMI JOIN web_pages USING (webpage_id)
WHERE tag IS NOT NULL
"""

PAGES_AFTER_CSV = r"""
SELECT webpage_id, nullif(regexp_replace(html, '\r\n?', chr(10), 'g'), '') AS html FROM web_pages
"""

TAG_INDEX = f"""
SELECT tag, (row_number() OVER (ORDER BY count(*) DESC, tag) - 1)::INTEGER AS tag_index,
       count(*) AS n_examples
FROM ({EXAMPLES}) GROUP BY tag
"""

JOIN_AUDIT = """
WITH fetched AS (SELECT webpage_id, true AS has_page FROM web_pages),
labelled AS (
    SELECT webpage_id, count(DISTINCT tag) AS tags, count(*) AS labels FROM page_tags GROUP BY ALL
),
asked AS (SELECT webpage_id, count(*) AS requests FROM page_requests GROUP BY ALL)
SELECT has_page IS NOT NULL AS has_page, requests IS NOT NULL AS requested,
       coalesce(tags, 0)::INTEGER AS n_tags, count(*) AS n_ids,
       coalesce(sum(labels), 0)::BIGINT AS n_label_rows,
       coalesce(sum(requests), 0)::BIGINT AS n_request_rows
FROM fetched FULL JOIN labelled USING (webpage_id) FULL JOIN asked USING (webpage_id)
WHERE webpage_id IS NOT NULL GROUP BY ALL
"""
