"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the source tables registered as views
under their own names. Tests run them in DuckDB on small tables and compare
the Spark jobs' rows with theirs. They describe results, not plans: the
fitment test here is the plain predicate over all rule and vehicle pairs.
"""

from __future__ import annotations


def _matches_cte(as_of: str = "2025-12-31", name: str = "matches", where: str = "TRUE") -> str:
    """CTE of distinct fitment matches in force on ``as_of`` (plain predicate)."""
    return f"""
{name} AS (
  SELECT DISTINCT v.vin, r.part_number, v.market_code, r.fitment_position,
         true AS is_applicable, r.rule_id AS matched_rule_id,
         r.rule_version AS matched_rule_version
  FROM fitment_rules r
  JOIN vehicles v ON v.model_type = r.model_type
  WHERE r.is_active AND r.valid_from <= DATE '{as_of}'
    AND (r.valid_to IS NULL OR r.valid_to >= DATE '{as_of}')
    AND r.part_number IN (SELECT part_number FROM parts WHERE is_active)
    AND (r.bm_type IS NULL OR r.bm_type = v.bm_type)
    AND (r.br_type IS NULL OR r.br_type = v.br_type)
    AND (r.market_code IS NULL OR r.market_code = v.market_code)
    AND len(list_filter(coalesce(r.required_options, []::VARCHAR[]),
            lambda x: x IS NOT NULL
                      AND NOT list_contains(coalesce(v.installed_options, []::VARCHAR[]), x))) = 0
    AND (len(list_filter(coalesce(r.required_options, []::VARCHAR[]), lambda x: x IS NULL)) = 0
         OR len(list_filter(coalesce(v.installed_options, []::VARCHAR[]), lambda x: x IS NULL)) > 0)
    AND ({where})
)"""


def _market_ctes(year: int = 2025, fleet: str = "fleet_year", suffix: str = "") -> str:
    """CTEs eligible/rated/potential/claim_t/sales_t/metrics for one year."""
    return f"""
{_matches_cte(f"{year}-12-31", f"matches{suffix}")},
fleet_year{suffix} AS (
  SELECT * FROM fleet WHERE is_active AND valid_from <= DATE '{year}-12-31'
    AND (valid_to IS NULL OR valid_to >= DATE '{year}-01-01')
),
eligible{suffix} AS (
  SELECT t.vin, t.part_number, t.market_code, f.vehicle_age_years
  FROM (SELECT DISTINCT vin, part_number, market_code FROM matches{suffix}) t
  JOIN {fleet}{suffix} f ON f.vin = t.vin AND f.market_code = t.market_code
),
rated{suffix} AS (
  SELECT e.*, r.age_min_years, r.age_max_years, r.annual_replacement_rate
  FROM eligible{suffix} e LEFT JOIN (SELECT * FROM replacement_rates WHERE is_active) r
    ON r.part_number = e.part_number AND r.market_code = e.market_code
   AND r.age_min_years <= e.vehicle_age_years AND e.vehicle_age_years <= r.age_max_years
),
potential{suffix} AS (
  SELECT market_code, part_number, count(DISTINCT vin) AS eligible_vehicle_count,
         sum(coalesce(annual_replacement_rate, 0.0)) AS total_market_potential_qty
  FROM rated{suffix} GROUP BY ALL
),
claim_t{suffix} AS (
  SELECT market_code, part_number, sum(replacement_qty) AS warranty_claim_qty FROM claims
  WHERE claim_status = 'APPROVED' AND claim_date BETWEEN DATE '{year}-01-01' AND DATE '{year}-12-31'
  GROUP BY ALL
),
sales_t{suffix} AS (
  SELECT market_code, part_number, sum(sold_qty) AS commercial_sales_qty FROM commercial_sales
  WHERE sale_date BETWEEN DATE '{year}-01-01' AND DATE '{year}-12-31'
  GROUP BY ALL
),
metrics{suffix} AS (
  SELECT p.market_code, p.part_number, CAST({year} AS INTEGER) AS reporting_year,
         p.eligible_vehicle_count, p.total_market_potential_qty,
         coalesce(c.warranty_claim_qty, 0.0) AS warranty_claim_qty, s.commercial_sales_qty,
         CASE WHEN s.commercial_sales_qty IS NOT NULL AND p.total_market_potential_qty > 0
              THEN 100.0 * s.commercial_sales_qty / p.total_market_potential_qty END
           AS captured_market_share_pct
  FROM potential{suffix} p
  LEFT JOIN claim_t{suffix} c ON c.market_code = p.market_code AND c.part_number = p.part_number
  LEFT JOIN sales_t{suffix} s ON s.market_code = p.market_code AND s.part_number = p.part_number
)"""


MATCH_FITMENT = f"WITH {_matches_cte()} SELECT * FROM matches"

MATCH_EXACT = (f"WITH {_matches_cte(where='r.bm_type IS NOT NULL AND r.br_type IS NOT NULL')} "
               "SELECT * FROM matches")
MATCH_BM_ONLY = (f"WITH {_matches_cte(where='r.bm_type IS NOT NULL AND r.br_type IS NULL')} "
                 "SELECT * FROM matches")
MATCH_BR_ONLY = (f"WITH {_matches_cte(where='r.bm_type IS NULL AND r.br_type IS NOT NULL')} "
                 "SELECT * FROM matches")
MATCH_MODEL_ONLY = (f"WITH {_matches_cte(where='r.bm_type IS NULL AND r.br_type IS NULL')} "
                    "SELECT * FROM matches")

RULES_IN_FORCE = """
SELECT * FROM fitment_rules WHERE is_active AND valid_from <= DATE '2025-12-31'
  AND (valid_to IS NULL OR valid_to >= DATE '2025-12-31')"""

ACTIVE_PARTS = "SELECT DISTINCT part_number FROM parts WHERE is_active"

RULE_SPECIFICITY = f"""
SELECT CASE WHEN bm_type IS NOT NULL AND br_type IS NOT NULL THEN 'exact'
            WHEN bm_type IS NOT NULL THEN 'bm_only'
            WHEN br_type IS NOT NULL THEN 'br_only' ELSE 'model_only' END AS specificity,
       count(*) AS rule_rows, count(DISTINCT (rule_id, rule_version)) AS distinct_rules,
       count(*) FILTER (WHERE market_code IS NULL) AS wildcard_market_rows
FROM ({RULES_IN_FORCE}) GROUP BY 1"""

RULES_FOR_ACTIVE_PARTS = """
SELECT * FROM fitment_rules WHERE part_number IN (SELECT part_number FROM parts WHERE is_active)"""

DISTINCT_VEHICLE_PARTS = f"""WITH {_matches_cte()}
SELECT vin, part_number, market_code, count(*) AS match_rows FROM matches GROUP BY ALL"""

FITMENT_COVERAGE_BY_PART = f"""WITH {_matches_cte()}
SELECT part_number, count(DISTINCT vin) AS vehicle_count,
       count(DISTINCT market_code) AS market_count,
       count(DISTINCT (matched_rule_id, matched_rule_version)) AS rule_count
FROM matches GROUP BY ALL"""

PARTS_PER_VEHICLE = f"""WITH {_matches_cte()}
SELECT vin, count(DISTINCT part_number) AS part_count,
       count(DISTINCT fitment_position) AS position_count, count(*) AS match_rows
FROM matches GROUP BY ALL"""

UNMATCHED_VEHICLES = f"""WITH {_matches_cte()}
SELECT vin, count(*) AS snapshot_count FROM vehicles
WHERE vin NOT IN (SELECT vin FROM matches) GROUP BY ALL"""

IDLE_RULES = f"""WITH {_matches_cte()}
SELECT DISTINCT rule_id, rule_version, part_number, model_type FROM ({RULES_IN_FORCE}) r
WHERE part_number IN (SELECT part_number FROM parts WHERE is_active)
  AND NOT EXISTS (SELECT 1 FROM matches m WHERE m.matched_rule_id = r.rule_id
                  AND m.matched_rule_version = r.rule_version)"""

RULES_FOR_UNKNOWN_PARTS = """
SELECT part_number, count(*) AS rule_rows, count(DISTINCT (rule_id, rule_version)) AS distinct_rules
FROM fitment_rules WHERE part_number NOT IN (SELECT part_number FROM parts) GROUP BY ALL"""

MATCH_SELECTIVITY = f"""WITH {_matches_cte()},
c AS (SELECT (SELECT count(*) FROM vehicles) AS vehicle_count,
             (SELECT count(DISTINCT part_number) FROM parts WHERE is_active) AS active_part_count,
             (SELECT count(*) FROM matches) AS optimized_match_count,
             (SELECT count(DISTINCT (vin, part_number)) FROM matches)
               AS unique_vehicle_part_match_count)
SELECT vehicle_count, active_part_count, vehicle_count * active_part_count AS naive_candidate_pairs,
       optimized_match_count, unique_vehicle_part_match_count,
       CASE WHEN vehicle_count * active_part_count = 0 THEN 0.0
            ELSE 100.0 * (1 - unique_vehicle_part_match_count
                              / (vehicle_count * active_part_count)) END
         AS candidate_reduction_pct
FROM c"""

APPLICABILITY_DIFF_DATES = f"""WITH {_matches_cte('2024-12-31', 'a')}, {_matches_cte('2025-12-31', 'b')}
SELECT vin, part_number, market_code, fitment_position, matched_rule_id, matched_rule_version,
       'added' AS side
FROM (SELECT vin, part_number, market_code, fitment_position, matched_rule_id, matched_rule_version FROM b
      EXCEPT SELECT vin, part_number, market_code, fitment_position, matched_rule_id, matched_rule_version FROM a)
UNION ALL
SELECT vin, part_number, market_code, fitment_position, matched_rule_id, matched_rule_version,
       'removed' AS side
FROM (SELECT vin, part_number, market_code, fitment_position, matched_rule_id, matched_rule_version FROM a
      EXCEPT SELECT vin, part_number, market_code, fitment_position, matched_rule_id, matched_rule_version FROM b)"""

FLEET_IN_YEAR = """
SELECT * FROM fleet WHERE is_active AND valid_from <= DATE '2025-12-31'
  AND (valid_to IS NULL OR valid_to >= DATE '2025-01-01')"""

ELIGIBLE_FLEET = f"WITH {_market_ctes()} SELECT * FROM eligible"

ATTACH_RATES = f"""WITH {_market_ctes()}
SELECT vin, part_number, market_code, vehicle_age_years, annual_replacement_rate FROM rated"""

MARKET_POTENTIAL = f"WITH {_market_ctes()} SELECT * FROM potential"

CLAIM_TOTALS = f"WITH {_market_ctes()} SELECT * FROM claim_t"

SALES_TOTALS = f"WITH {_market_ctes()} SELECT * FROM sales_t"

MARKET_METRICS = f"WITH {_market_ctes()} SELECT * FROM metrics"

MARKET_METRICS_CLAIMS_ONLY = f"""WITH {_market_ctes()}
SELECT market_code, part_number, reporting_year, eligible_vehicle_count,
       total_market_potential_qty, warranty_claim_qty,
       CAST(NULL AS DOUBLE) AS commercial_sales_qty,
       CAST(NULL AS DOUBLE) AS captured_market_share_pct
FROM metrics"""

MARKET_METRICS_BY_YEAR = "WITH " + ",".join(
    _market_ctes(y, suffix=f"_{y}") for y in range(2021, 2026)) + " " + " UNION ALL ".join(
    f"SELECT * FROM metrics_{y}" for y in range(2021, 2026))

TOP_POTENTIAL = f"""WITH {_market_ctes()}
SELECT *, CAST(row_number() OVER (ORDER BY total_market_potential_qty DESC,
       market_code ASC NULLS FIRST, part_number ASC NULLS FIRST) AS INTEGER) AS rank
FROM metrics ORDER BY rank LIMIT 50"""

POTENTIAL_BY_AGE_BAND = f"""WITH {_market_ctes()}
SELECT market_code, part_number, age_min_years, age_max_years, count(DISTINCT vin) AS vehicle_count,
       sum(coalesce(annual_replacement_rate, 0.0)) AS potential_qty
FROM rated WHERE age_min_years IS NOT NULL GROUP BY ALL"""

MARKET_ROLLUP = f"""WITH {_market_ctes()},
v AS (SELECT market_code, count(DISTINCT vin) AS eligible_vehicle_count FROM eligible GROUP BY ALL),
s AS (SELECT market_code, count(*) AS part_count,
             sum(total_market_potential_qty) AS total_market_potential_qty,
             sum(warranty_claim_qty) AS warranty_claim_qty,
             sum(commercial_sales_qty) AS commercial_sales_qty
      FROM metrics GROUP BY ALL)
SELECT s.market_code, s.part_count, coalesce(v.eligible_vehicle_count, 0) AS eligible_vehicle_count,
       s.total_market_potential_qty, s.warranty_claim_qty, s.commercial_sales_qty,
       CASE WHEN s.commercial_sales_qty IS NOT NULL AND s.total_market_potential_qty > 0
            THEN 100.0 * s.commercial_sales_qty / s.total_market_potential_qty END
         AS captured_market_share_pct
FROM s LEFT JOIN v ON v.market_code = s.market_code"""

UNCOVERED_AGES = f"""WITH {_market_ctes()},
has AS (SELECT DISTINCT part_number, market_code FROM replacement_rates WHERE is_active)
SELECT r.part_number, r.market_code, r.vehicle_age_years, count(DISTINCT r.vin) AS vehicle_count,
       count(*) AS row_count,
       bool_or(h.part_number IS NOT NULL) AS has_any_rate
FROM rated r LEFT JOIN has h ON h.part_number = r.part_number AND h.market_code = r.market_code
WHERE r.age_min_years IS NULL GROUP BY ALL"""

SALES_WITHOUT_POTENTIAL = f"""WITH {_market_ctes()}
SELECT s.* FROM sales_t s WHERE NOT EXISTS (
  SELECT 1 FROM metrics m WHERE m.market_code = s.market_code AND m.part_number = s.part_number)"""

TOP_CLAIMED_PARTS = f"""WITH {_market_ctes()}
SELECT * FROM (
  SELECT market_code, part_number, warranty_claim_qty,
         CAST(row_number() OVER (PARTITION BY market_code
              ORDER BY warranty_claim_qty DESC, part_number ASC) AS INTEGER) AS rank
  FROM claim_t WHERE market_code IS NOT NULL AND warranty_claim_qty IS NOT NULL)
WHERE rank <= 20"""

MONTHLY_CLAIM_TREND = """
SELECT market_code, part_number, CAST(date_trunc('month', claim_date) AS DATE) AS month,
       sum(replacement_qty) AS approved_qty, count(*) AS line_count
FROM claims WHERE claim_status = 'APPROVED' GROUP BY ALL"""

LATE_CLAIMS = """
SELECT CAST(year(claim_date) AS INTEGER) AS claim_year, count(*) AS total_lines,
       count(*) FILTER (WHERE loaded_at >= make_timestamp(year(claim_date) + 1, 1, 1, 0, 0, 0))
         AS late_lines,
       coalesce(sum(replacement_qty) FILTER (
         WHERE loaded_at >= make_timestamp(year(claim_date) + 1, 1, 1, 0, 0, 0)
           AND claim_status = 'APPROVED'), 0.0) AS late_approved_qty
FROM claims GROUP BY 1"""

CLAIMS_UNKNOWN_VIN = """
SELECT * FROM claims c WHERE c.vin IS NULL OR (
  NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vin = c.vin)
  AND NOT EXISTS (SELECT 1 FROM fleet f WHERE f.vin = c.vin))"""

CLAIMS_WITHOUT_FITMENT = f"""WITH {_matches_cte()}
SELECT * FROM claims c WHERE claim_status = 'APPROVED'
  AND claim_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND NOT EXISTS (SELECT 1 FROM matches m WHERE m.vin = c.vin AND m.market_code = c.market_code
                  AND m.part_number = c.part_number)"""

# Each condition is one EXISTS over what met the earlier ones.
CLAIM_MISMATCH_REASONS = f"""WITH in_force AS ({RULES_IN_FORCE}),
claimed AS (
  SELECT vin, market_code, part_number, count(*) AS claim_lines FROM ({CLAIMS_WITHOUT_FITMENT}) GROUP BY ALL
),
pairs AS (
  SELECT c.vin, c.part_number, c.market_code,
         coalesce(r.bm_type IS NULL OR r.bm_type = v.bm_type, false)
           AND coalesce(r.br_type IS NULL OR r.br_type = v.br_type, false) AS variant,
         coalesce(r.market_code IS NULL OR r.market_code = v.market_code, false) AS rule_market
  FROM claimed c JOIN vehicles v ON v.vin = c.vin AND v.market_code = c.market_code
  JOIN in_force r ON r.part_number = c.part_number AND r.model_type = v.model_type
)
SELECT vin, market_code, part_number, CASE
    WHEN NOT EXISTS (FROM vehicles v WHERE v.vin = c.vin) THEN 'unknown_vehicle'
    WHEN NOT EXISTS (FROM vehicles v WHERE v.vin = c.vin AND v.market_code = c.market_code) THEN 'other_market'
    WHEN NOT EXISTS (FROM parts p WHERE p.part_number = c.part_number AND p.is_active) THEN 'inactive_part'
    WHEN NOT EXISTS (FROM in_force r WHERE r.part_number = c.part_number) THEN 'no_rule'
    WHEN NOT EXISTS (FROM pairs p WHERE p.vin = c.vin AND p.part_number = c.part_number
                     AND p.market_code = c.market_code) THEN 'model'
    WHEN NOT EXISTS (FROM pairs p WHERE p.vin = c.vin AND p.part_number = c.part_number
                     AND p.market_code = c.market_code AND variant) THEN 'variant'
    WHEN NOT EXISTS (FROM pairs p WHERE p.vin = c.vin AND p.part_number = c.part_number
                     AND p.market_code = c.market_code AND variant AND rule_market) THEN 'rule_market'
    ELSE 'options' END AS reason, claim_lines
FROM claimed c"""

# One SELECT per year over that year's matches.
MARKET_POTENTIAL_OUTLOOK = "WITH " + ",".join(
    _matches_cte(f"{y}-12-31", f"matches_{y}") for y in range(2021, 2031)) + """,
built AS (SELECT vin, year(min(built_on)) AS built FROM vehicle_builds GROUP BY vin),
triples AS (""" + " UNION ALL ".join(f"""
  SELECT DISTINCT m.vin, m.part_number, m.market_code, CAST({y} AS INTEGER) AS reporting_year
  FROM matches_{y} m JOIN fleet f ON f.vin = m.vin AND f.market_code = m.market_code
  WHERE f.is_active AND f.valid_from <= DATE '{y}-12-31'
    AND (f.valid_to IS NULL OR f.valid_to >= DATE '{y}-01-01')""" for y in range(2021, 2031)) + """),
rated AS (
  SELECT t.*, (SELECT coalesce(sum(r.annual_replacement_rate), 0.0) FROM replacement_rates r
               WHERE r.is_active AND r.part_number = t.part_number AND r.market_code = t.market_code
                 AND t.reporting_year - t.built BETWEEN r.age_min_years AND r.age_max_years) AS qty
  FROM (SELECT t.*, b.built FROM triples t LEFT JOIN built b ON b.vin = t.vin) t
)
SELECT market_code, part_number, reporting_year, count(*) AS eligible_vehicle_count,
       sum(qty) AS total_market_potential_qty
FROM rated GROUP BY ALL"""

OBSERVED_REPLACEMENT_RATES = f"""WITH {_matches_cte()},
pairs AS (
  SELECT t.*, f.vehicle_age_years AS age, greatest(f.valid_from, DATE '2025-01-01') AS lo,
         least(coalesce(f.valid_to, DATE '2025-12-31'), DATE '2025-12-31') AS hi
  FROM (SELECT DISTINCT vin, part_number, market_code FROM matches) t
  JOIN (SELECT DISTINCT * FROM fleet WHERE is_active AND valid_from <= DATE '2025-12-31'
          AND (valid_to IS NULL OR valid_to >= DATE '2025-01-01')) f
    ON f.vin = t.vin AND f.market_code = t.market_code
),
served AS (
  SELECT p.part_number, p.market_code, p.age, greatest(p.hi - p.lo + 1, 0) AS days,
         (SELECT coalesce(sum(c.replacement_qty), 0.0) FROM claims c
          WHERE c.claim_status = 'APPROVED' AND c.vin = p.vin AND c.market_code = p.market_code
            AND c.part_number = p.part_number AND c.claim_date BETWEEN p.lo AND p.hi) AS qty
  FROM pairs p
),
bands AS (
  SELECT part_number, market_code, age_min_years, age_max_years, max(annual_replacement_rate) AS assumed_rate
  FROM replacement_rates WHERE is_active GROUP BY ALL
)
SELECT b.part_number, b.market_code, age_min_years, age_max_years, sum(days) / 365.0 AS vehicle_years,
       sum(qty) AS claimed_qty, CASE WHEN sum(days) > 0 THEN sum(qty) / (sum(days) / 365.0) END AS observed_rate,
       any_value(assumed_rate) AS assumed_rate
FROM bands b JOIN served s ON s.part_number = b.part_number AND s.market_code = b.market_code
 AND s.age BETWEEN b.age_min_years AND b.age_max_years
GROUP BY b.part_number, b.market_code, age_min_years, age_max_years"""

DUPLICATE_CLAIM_LINES = """
SELECT claim_id, vin, market_code, part_number, claim_date, claim_status, replacement_qty,
       loaded_at, count(*) AS copies
FROM claims GROUP BY ALL HAVING count(*) > 1"""

FLEET_INTERVAL_OVERLAPS = """
WITH f AS (SELECT DISTINCT * FROM fleet WHERE is_active),
i AS (SELECT row_number() OVER () AS id, * FROM f),
p AS (SELECT a.vin, a.market_code <> b.market_code AS cross_market
      FROM i a JOIN i b ON a.vin = b.vin AND a.id < b.id
      WHERE a.valid_from <= coalesce(b.valid_to, DATE '9999-12-31')
        AND b.valid_from <= coalesce(a.valid_to, DATE '9999-12-31')
        AND coalesce(a.valid_to, DATE '9999-12-31') >= a.valid_from
        AND coalesce(b.valid_to, DATE '9999-12-31') >= b.valid_from)
SELECT vin, count(*) AS overlap_pairs, count(*) FILTER (WHERE cross_market) AS cross_market_pairs
FROM p GROUP BY vin"""

VEHICLE_SNAPSHOT_CONFLICTS = """
WITH s AS (SELECT vin, market_code, model_type, bm_type, br_type,
                  list_sort(list_distinct(coalesce(installed_options, []::VARCHAR[]))) AS opts,
                  len(list_filter(coalesce(installed_options, []::VARCHAR[]), lambda x: x IS NULL)) > 0
                    AS has_null
           FROM vehicles)
SELECT vin, count(DISTINCT (market_code, model_type, bm_type, br_type, opts, has_null))
         AS snapshot_count,
       count(DISTINCT market_code) AS market_count
FROM s GROUP BY vin HAVING count(DISTINCT (market_code, model_type, bm_type, br_type, opts, has_null)) >= 2"""

QUARANTINE_RATE_OVERLAPS = """
WITH a AS (SELECT row_number() OVER () AS id, * FROM replacement_rates WHERE is_active),
v AS (SELECT *, age_min_years IS NOT NULL AND age_max_years IS NOT NULL
                AND age_min_years <= age_max_years AS ok FROM a)
SELECT part_number, market_code, age_min_years, age_max_years, annual_replacement_rate, is_active,
       CASE WHEN NOT ok THEN 'invalid_band' ELSE 'overlap' END AS reason
FROM v x
WHERE NOT ok OR EXISTS (SELECT 1 FROM v y WHERE y.ok AND y.id <> x.id
  AND y.part_number = x.part_number AND y.market_code = x.market_code
  AND y.age_min_years <= x.age_max_years AND x.age_min_years <= y.age_max_years)"""

QUARANTINE_INVALID_RULES = """
WITH r AS (
  SELECT f.*, CASE WHEN model_type IS NULL THEN 'null_model_type'
                   WHEN valid_from IS NULL THEN 'null_valid_from'
                   WHEN is_active IS NULL THEN 'null_is_active'
                   WHEN valid_to < valid_from THEN 'reversed_interval'
                   WHEN part_number NOT IN (SELECT part_number FROM parts) THEN 'unknown_part'
              END AS reason
  FROM fitment_rules f),
n AS (SELECT *, row_number() OVER (PARTITION BY rule_id, rule_version, part_number, model_type,
        bm_type, br_type, market_code, fitment_position, required_options, valid_from, valid_to,
        is_active) AS rn FROM r)
SELECT rule_id, rule_version, part_number, model_type, bm_type, br_type, market_code,
       fitment_position, required_options, valid_from, valid_to, is_active,
       CASE WHEN reason IS NULL AND rn > 1 THEN 'repeated_row' ELSE reason END AS reason
FROM n WHERE reason IS NOT NULL OR rn > 1"""

CHECK_CONTRACT = """
WITH d AS (
  SELECT 'parts' AS t, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS c
    FROM (SELECT count(*) n FROM parts GROUP BY part_number)
  UNION ALL SELECT 'fitment_rules', coalesce(sum(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT count(*) n FROM fitment_rules GROUP BY rule_id, rule_version, fitment_position)
  UNION ALL SELECT 'fleet', coalesce(sum(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT count(*) n FROM fleet GROUP BY vin, market_code, valid_from)
  UNION ALL SELECT 'replacement_rates', coalesce(sum(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT count(*) n FROM replacement_rates GROUP BY part_number, market_code, age_min_years)
  UNION ALL SELECT 'commercial_sales', coalesce(sum(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT count(*) n FROM commercial_sales GROUP BY sale_id)
  UNION ALL SELECT 'demand_history', coalesce(sum(n) FILTER (WHERE n > 1), 0)
    FROM (SELECT count(*) n FROM demand_history GROUP BY series_id, ds)),
q AS (
  SELECT 'parts' AS t, count(*) FILTER (WHERE part_number IS NULL OR is_active IS NULL) AS c FROM parts
  UNION ALL SELECT 'fitment_rules', count(*) FILTER (WHERE rule_id IS NULL OR rule_version IS NULL
    OR fitment_position IS NULL OR is_active IS NULL OR model_type IS NULL OR valid_from IS NULL)
    FROM fitment_rules
  UNION ALL SELECT 'vehicles', count(*) FILTER (WHERE vin IS NULL OR model_type IS NULL) FROM vehicles
  UNION ALL SELECT 'fleet', count(*) FILTER (WHERE vin IS NULL OR market_code IS NULL
    OR valid_from IS NULL OR is_active IS NULL) FROM fleet
  UNION ALL SELECT 'replacement_rates', count(*) FILTER (WHERE part_number IS NULL
    OR market_code IS NULL OR age_min_years IS NULL OR is_active IS NULL) FROM replacement_rates
  UNION ALL SELECT 'claims', count(*) FILTER (WHERE claim_id IS NULL OR vin IS NULL
    OR market_code IS NULL OR part_number IS NULL OR claim_date IS NULL OR claim_status IS NULL)
    FROM claims
  UNION ALL SELECT 'commercial_sales', count(*) FILTER (WHERE sale_id IS NULL) FROM commercial_sales
  UNION ALL SELECT 'demand_history', count(*) FILTER (WHERE series_id IS NULL OR ds IS NULL)
    FROM demand_history)
SELECT t AS table_name, 'duplicate_key' AS check_name, CAST(c AS BIGINT) AS violation_count FROM d
UNION ALL
SELECT t, 'null_required', CAST(c AS BIGINT) FROM q"""

MONTHLY_DEMAND_HISTORY = """
WITH s AS (SELECT DISTINCT ON (sale_id) * FROM commercial_sales WHERE market_code IS NOT NULL)
SELECT part_number || '|' || market_code AS series_id,
       CAST(last_day(sale_date) AS TIMESTAMP) AS ds, sum(sold_qty) AS y_demand
FROM s GROUP BY ALL"""

_SERIES_CHECKS = """
WITH h AS (SELECT *, year(ds) * 12 + month(ds) - 1 AS m FROM demand_history),
dup AS (SELECT series_id, max(n) > 1 AS dup FROM (
          SELECT series_id, m, count(*) AS n FROM h GROUP BY ALL) GROUP BY ALL),
st AS (SELECT series_id, count(*) AS n_rows,
              count(*) FILTER (WHERE y_demand IS NULL) AS n_null,
              count(*) FILTER (WHERE y_demand IS NOT NULL AND NOT isfinite(y_demand)) AS n_nf,
              count(*) FILTER (WHERE isfinite(y_demand) AND y_demand < 0) AS n_neg,
              count(*) FILTER (WHERE ds <> CAST(last_day(ds) AS TIMESTAMP)) AS n_end,
              min(ds) AS first_ds, max(ds) AS last_ds, min(m) AS lo, max(m) AS hi
       FROM h GROUP BY ALL),
checks AS (
  SELECT st.series_id, st.n_rows, st.first_ds, st.last_ds, st.lo, st.hi,
         CASE WHEN n_null > 0 THEN 'null_value' WHEN n_nf > 0 THEN 'non_finite'
              WHEN n_neg > 0 THEN 'negative' WHEN dup.dup THEN 'duplicate_month'
              WHEN n_end > 0 THEN 'not_month_end' WHEN hi - lo + 1 < 24 THEN 'too_short'
         END AS reason
  FROM st JOIN dup USING (series_id))"""

CHECK_SERIES = _SERIES_CHECKS + """
SELECT series_id, reason IS NULL AS is_valid, reason, n_rows, first_ds, last_ds FROM checks"""

_GRID = _SERIES_CHECKS + """,
grid AS (
  SELECT c.series_id, g.m, coalesce(h.y_demand, 0.0) AS y,
         max(g.m) OVER (PARTITION BY c.series_id) AS T, c.lo
  FROM checks c, LATERAL (SELECT unnest(range(c.lo, c.hi + 1)) AS m) g
  LEFT JOIN h ON h.series_id = c.series_id AND h.m = g.m
  WHERE c.reason IS NULL)"""

RESAMPLE_MONTHLY = _GRID + """
SELECT series_id, CAST(last_day(make_date(CAST(floor(m / 12) AS INTEGER), CAST(m % 12 + 1 AS INTEGER), 1)) AS TIMESTAMP) AS ds,
       y AS y_demand FROM grid"""

FORECAST_SEASONAL_NAIVE = _GRID + """
SELECT series_id, 'seasonal_naive' AS model,
       last_day(make_date(CAST(floor((m + 12) / 12) AS INTEGER), CAST((m + 12) % 12 + 1 AS INTEGER), 1)) AS ds,
       y AS yhat, 'ok' AS status
FROM grid WHERE m > T - 12"""

BACKTEST_SEASONAL_NAIVE = _GRID + """,
o AS (SELECT DISTINCT series_id, T, lo, T - k AS o FROM grid, (SELECT unnest([12, 9, 6, 3]) AS k)
      WHERE T - k - lo + 1 >= 24),
p AS (SELECT o.series_id, o.o, g.y, g0.y AS yhat FROM o
      JOIN grid g ON g.series_id = o.series_id AND g.m > o.o AND g.m <= least(o.o + 12, o.T)
      JOIN grid g0 ON g0.series_id = o.series_id AND g0.m = g.m - 12)
SELECT series_id, 'seasonal_naive' AS model,
       last_day(make_date(CAST(floor(o / 12) AS INTEGER), CAST(o % 12 + 1 AS INTEGER), 1)) AS origin,
       count(*) AS n_points,
       avg(CASE WHEN abs(y) + abs(yhat) = 0 THEN 0.0
                ELSE 2 * abs(y - yhat) / (abs(y) + abs(yhat)) END) AS smape
FROM p GROUP BY ALL"""

# The latest in-service row per VIN and market; only the columns fixed by the
# ordering (start, then age) are stated, since further ties may pick any row.
ONE_FLEET_ROW_ORDERED_COLUMNS = """
SELECT vin, market_code, vehicle_age_years, valid_from FROM (
  SELECT *, row_number() OVER (PARTITION BY vin, market_code ORDER BY valid_from DESC,
         vehicle_age_years DESC NULLS LAST) AS rn
  FROM fleet WHERE is_active AND valid_from <= DATE '2025-12-31'
    AND (valid_to IS NULL OR valid_to >= DATE '2025-01-01'))
WHERE rn = 1"""

STREAMING_CLAIM_TOTALS = """
SELECT market_code, part_number, CAST(year(claim_date) AS INTEGER) AS claim_year,
       sum(replacement_qty) AS approved_qty, count(*) AS line_count
FROM claims WHERE claim_status = 'APPROVED' GROUP BY ALL"""

CLAIMS_STREAM_INGEST = "SELECT DISTINCT * FROM claims"

POTENTIAL_CHANGE_DRIVERS = f"""WITH {_matches_cte('2024-12-31', 'a')}, {_matches_cte('2025-12-31', 'b')},
t AS (SELECT vin, part_number, market_code, max(y) = 2025 AS new_fit, min(y) = 2024 AS old_fit
      FROM (SELECT *, 2024 AS y FROM a UNION ALL SELECT *, 2025 AS y FROM b) GROUP BY 1, 2, 3),
f AS (SELECT row_number() OVER () AS fleet_row, vin, market_code, vehicle_age_years,
             valid_from <= DATE '2024-12-31' AND (valid_to IS NULL OR valid_to >= DATE '2024-01-01') AS old_row,
             valid_from <= DATE '2025-12-31' AND (valid_to IS NULL OR valid_to >= DATE '2025-01-01') AS new_row
      FROM fleet WHERE is_active),
p AS (SELECT t.*, f.old_row, f.new_row,
             coalesce((SELECT sum(annual_replacement_rate) FROM replacement_rates r
                       WHERE r.is_active AND r.part_number = t.part_number AND r.market_code = t.market_code
                         AND f.vehicle_age_years BETWEEN r.age_min_years AND r.age_max_years), 0.0) AS qty
      FROM t JOIN f ON f.vin = t.vin AND f.market_code = t.market_code)
SELECT market_code, part_number,
       coalesce(sum(qty) FILTER (WHERE old_fit AND old_row), 0.0) AS potential_2024_qty,
       coalesce(sum(qty) FILTER (WHERE new_fit AND new_row), 0.0) AS potential_2025_qty,
       coalesce(sum(qty) FILTER (WHERE new_fit AND NOT old_fit AND old_row), 0.0) AS fitment_gained_qty,
       coalesce(sum(qty) FILTER (WHERE old_fit AND NOT new_fit AND old_row), 0.0) AS fitment_lost_qty,
       coalesce(sum(qty) FILTER (WHERE new_fit AND new_row AND NOT old_row), 0.0) AS fleet_gained_qty,
       coalesce(sum(qty) FILTER (WHERE new_fit AND old_row AND NOT new_row), 0.0) AS fleet_lost_qty
FROM p WHERE (old_fit AND old_row) OR (new_fit AND old_row) OR (new_fit AND new_row) GROUP BY ALL"""

BUILD_YEAR_CLAIM_RATIO = f"""WITH {_matches_cte()},
built AS (SELECT vin, year(min(built_on)) AS build_year FROM vehicle_builds
          WHERE built_on <> DATE '1900-01-01' GROUP BY vin),
vehicle_year AS (
  SELECT DISTINCT m.vin, m.part_number, b.build_year, y.y FROM matches m
  JOIN (SELECT unnest(range(2021, 2026)) AS y) y ON true
  JOIN built b ON b.vin = m.vin AND b.build_year <= y.y
  JOIN fleet f ON f.vin = m.vin AND f.market_code = m.market_code AND f.is_active
   AND f.valid_from <= make_date(y.y, 12, 31) AND (f.valid_to IS NULL OR f.valid_to >= make_date(y.y, 1, 1))),
counted AS (
  SELECT v.*, v.y - v.build_year AS age, coalesce(c.n, 0) AS n FROM vehicle_year v
  LEFT JOIN (SELECT vin, part_number, year(claim_date) AS y, count(*) AS n FROM claims
             WHERE claim_status = 'APPROVED' AND replacement_qty > 0 GROUP BY ALL) c
    ON c.vin = v.vin AND c.part_number = v.part_number AND c.y = v.y),
expected AS (SELECT part_number, age, sum(n) / count(*) AS rate FROM counted GROUP BY ALL)
SELECT part_number, CAST(build_year AS INTEGER) AS build_year, count(*) AS vehicle_years,
       CAST(sum(n) AS BIGINT) AS claim_count, sum(rate) AS expected_claim_count,
       CASE WHEN sum(rate) > 0 THEN sum(n) / sum(rate) END AS claim_ratio
FROM counted JOIN expected USING (part_number, age) GROUP BY ALL"""

QUARANTINED_MARKET_SHARE = f"""WITH {_matches_cte()},
one_row AS (SELECT vin, market_code, vehicle_age_years FROM fleet
  WHERE is_active AND valid_from <= DATE '2025-12-31' AND (valid_to IS NULL OR valid_to >= DATE '2025-01-01')
  QUALIFY row_number() OVER (PARTITION BY vin, market_code
                             ORDER BY valid_from DESC, vehicle_age_years DESC NULLS LAST) = 1),
numbered AS (SELECT row_number() OVER () AS id, * FROM replacement_rates WHERE is_active AND age_min_years <= age_max_years),
clean AS (SELECT * FROM numbered a WHERE NOT EXISTS (
  SELECT 1 FROM numbered b WHERE b.id <> a.id AND b.part_number = a.part_number AND b.market_code = a.market_code
     AND b.age_min_years <= a.age_max_years AND a.age_min_years <= b.age_max_years)),
vehicle AS (
  SELECT m.market_code, m.part_number, r.annual_replacement_rate AS rate
  FROM (SELECT DISTINCT vin, part_number, market_code FROM matches) m
  JOIN one_row f ON f.vin = m.vin AND f.market_code = m.market_code
  LEFT JOIN clean r ON r.part_number = m.part_number AND r.market_code = m.market_code
   AND f.vehicle_age_years BETWEEN r.age_min_years AND r.age_max_years),
potential AS (SELECT market_code, part_number, count(*) AS eligible_vehicle_count,
                     count(*) FILTER (WHERE rate IS NULL) AS uncovered_vehicle_count,
                     sum(rate) AS total_market_potential_qty FROM vehicle GROUP BY ALL),
c AS (SELECT market_code, part_number, sum(replacement_qty) AS qty FROM (SELECT DISTINCT * FROM claims)
      WHERE claim_status = 'APPROVED' AND year(claim_date) = 2025 GROUP BY ALL),
s AS (SELECT market_code, part_number, sum(sold_qty) AS qty FROM (SELECT DISTINCT * FROM commercial_sales)
      WHERE year(sale_date) = 2025 GROUP BY ALL)
SELECT p.market_code, p.part_number, 2025 AS reporting_year, eligible_vehicle_count, uncovered_vehicle_count,
       total_market_potential_qty, coalesce(c.qty, 0.0) AS warranty_claim_qty, s.qty AS commercial_sales_qty,
       CASE WHEN total_market_potential_qty > 0 THEN 100.0 * s.qty / total_market_potential_qty END
         AS captured_market_share_pct
FROM potential p LEFT JOIN c USING (market_code, part_number) LEFT JOIN s USING (market_code, part_number)"""

ALL: dict[str, str] = {
    "match_fitment": MATCH_FITMENT,
    "match_exact": MATCH_EXACT,
    "match_bm_only": MATCH_BM_ONLY,
    "match_br_only": MATCH_BR_ONLY,
    "match_model_only": MATCH_MODEL_ONLY,
    "rules_in_force": RULES_IN_FORCE,
    "active_parts": ACTIVE_PARTS,
    "rule_specificity": RULE_SPECIFICITY,
    "rules_for_active_parts": RULES_FOR_ACTIVE_PARTS,
    "distinct_vehicle_parts": DISTINCT_VEHICLE_PARTS,
    "fitment_coverage_by_part": FITMENT_COVERAGE_BY_PART,
    "parts_per_vehicle": PARTS_PER_VEHICLE,
    "unmatched_vehicles": UNMATCHED_VEHICLES,
    "idle_rules": IDLE_RULES,
    "rules_for_unknown_parts": RULES_FOR_UNKNOWN_PARTS,
    "match_selectivity": MATCH_SELECTIVITY,
    "applicability_diff_dates": APPLICABILITY_DIFF_DATES,
    "fleet_in_year": FLEET_IN_YEAR,
    "eligible_fleet": ELIGIBLE_FLEET,
    "attach_rates": ATTACH_RATES,
    "market_potential": MARKET_POTENTIAL,
    "claim_totals": CLAIM_TOTALS,
    "sales_totals": SALES_TOTALS,
    "market_metrics": MARKET_METRICS,
    "market_metrics_claims_only": MARKET_METRICS_CLAIMS_ONLY,
    "market_metrics_by_year": MARKET_METRICS_BY_YEAR,
    "top_potential": TOP_POTENTIAL,
    "potential_by_age_band": POTENTIAL_BY_AGE_BAND,
    "market_rollup": MARKET_ROLLUP,
    "uncovered_ages": UNCOVERED_AGES,
    "sales_without_potential": SALES_WITHOUT_POTENTIAL,
    "top_claimed_parts": TOP_CLAIMED_PARTS,
    "monthly_claim_trend": MONTHLY_CLAIM_TREND,
    "late_claims": LATE_CLAIMS,
    "claims_unknown_vin": CLAIMS_UNKNOWN_VIN,
    "claims_without_fitment": CLAIMS_WITHOUT_FITMENT,
    "claim_mismatch_reasons": CLAIM_MISMATCH_REASONS,
    "market_potential_outlook": MARKET_POTENTIAL_OUTLOOK,
    "observed_replacement_rates": OBSERVED_REPLACEMENT_RATES,
    "incremental_applicability": MATCH_FITMENT,
    "potential_change_drivers": POTENTIAL_CHANGE_DRIVERS,
    "build_year_claim_ratio": BUILD_YEAR_CLAIM_RATIO,
    "quarantined_market_share": QUARANTINED_MARKET_SHARE,
    "duplicate_claim_lines": DUPLICATE_CLAIM_LINES,
    "fleet_interval_overlaps": FLEET_INTERVAL_OVERLAPS,
    "vehicle_snapshot_conflicts": VEHICLE_SNAPSHOT_CONFLICTS,
    "quarantine_rate_overlaps": QUARANTINE_RATE_OVERLAPS,
    "quarantine_invalid_rules": QUARANTINE_INVALID_RULES,
    "check_contract": CHECK_CONTRACT,
    "monthly_demand_history": MONTHLY_DEMAND_HISTORY,
    "check_series": CHECK_SERIES,
    "resample_monthly": RESAMPLE_MONTHLY,
    "forecast_seasonal_naive": FORECAST_SEASONAL_NAIVE,
    "backtest_seasonal_naive": BACKTEST_SEASONAL_NAIVE,
    "market_potential_share": MARKET_METRICS,
    "streaming_monthly_demand": MONTHLY_DEMAND_HISTORY,
    "incremental_market_metrics": MARKET_METRICS,
    "streaming_claim_totals": STREAMING_CLAIM_TOTALS,
    "claims_stream_ingest": CLAIMS_STREAM_INGEST,
}
