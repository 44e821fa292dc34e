"""The entity directory stated in portable SQL (DuckDB dialect), for tests."""

ENTITY_DIRECTORY_CLEAN_SQL = r"""
WITH span AS (SELECT entity_id, min(fiscal_year) AS first_fiscal_year,
                     max(fiscal_year) AS last_fiscal_year,
                     count(DISTINCT (fiscal_year, quarter)) AS vintage_count
              FROM filings GROUP BY entity_id)
SELECT e.entity_id,
       regexp_replace(regexp_replace(nfc_normalize(e.entity_name), '^\s+|\s+$', '', 'g'),
                      '\s+', ' ', 'g') AS display_name,
       lower(regexp_replace(regexp_replace(e.entity_type, '^\s+|\s+$', '', 'g'),
                            '\s+', ' ', 'g')) AS entity_type,
       e.region_code, e.population, s.first_fiscal_year, s.last_fiscal_year,
       coalesce(s.vintage_count, 0) AS vintage_count
FROM entities e LEFT JOIN span s USING (entity_id)"""
