"""Reference SQL (DuckDB dialect) for the player jobs."""

from pitboss.plans.detection_sql import SCORED_TABLE_SCOPE

UPSERT_PLAYER_PROFILES = """
SELECT player_id, change_id, updated_at, loyalty_no, full_name, tier, country, email, status FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY updated_at DESC, change_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM player_updates))
WHERE rn = 1 AND NOT is_deleted"""

PLAYER_PROFILE_HISTORY = """
SELECT change_id, player_id, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       lead(change_id) OVER w IS NULL AS is_current, is_deleted, tier
FROM (SELECT DISTINCT * FROM player_updates)
WINDOW w AS (PARTITION BY player_id ORDER BY updated_at, change_id)"""

WAGERS_WITH_PROFILE_TIER = """
WITH v AS (SELECT DISTINCT * FROM player_updates),
w AS (SELECT DISTINCT wager_id, player_id, placed_at FROM wagers WHERE player_id IS NOT NULL),
m AS (
  SELECT w.wager_id, arg_max(v.change_id, (v.updated_at, v.change_id)) AS cid
  FROM w JOIN v ON v.player_id = w.player_id AND v.updated_at <= w.placed_at
  GROUP BY w.wager_id
)
SELECT w.wager_id, w.player_id, w.placed_at,
       CASE WHEN NOT v.is_deleted THEN lower(v.tier) END AS tier,
       CASE WHEN NOT v.is_deleted THEN v.change_id END AS change_id
FROM w LEFT JOIN m USING (wager_id) LEFT JOIN v ON v.change_id = m.cid"""

ALERTS_WITH_PROFILES = (
    SCORED_TABLE_SCOPE
    + """
, firsts AS (
  SELECT player_id, arg_min(placed_at, (seq, table_id, wager_id)) AS first_alert_at,
         count(*) AS n_alerts
  FROM scored WHERE sus_actions > 50 GROUP BY player_id
), profiles AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY updated_at DESC, change_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM player_updates))
  WHERE rn = 1 AND NOT is_deleted
)
SELECT f.player_id, f.first_alert_at, f.n_alerts, p.loyalty_no,
       regexp_replace(p.full_name, '^\\s+|\\s+$', '', 'g') AS full_name, lower(p.tier) AS tier, p.status
FROM firsts f LEFT JOIN profiles p USING (player_id)"""
)

_VERDICTS = """
, verdicts AS (
  SELECT player_id, arg_max(verdict, (closed_at, review_id)) AS verdict
  FROM case_reviews WHERE verdict IS NOT NULL GROUP BY player_id
), flags AS (
  SELECT player_id, max(sus_actions) > 50 AS threshold,
         bool_or(n_bets > 50 AND 2 * sus_actions > n_bets) AS ratio
  FROM scored GROUP BY player_id
)"""

REVIEW_OUTCOMES_VS_ALERTS = (
    SCORED_TABLE_SCOPE
    + _VERDICTS
    + """
SELECT v.verdict, coalesce(f.threshold, false) AS alerted, count(*) AS n_players
FROM verdicts v LEFT JOIN flags f USING (player_id) GROUP BY ALL"""
)

RULE_COMPARISON = (
    SCORED_TABLE_SCOPE
    + _VERDICTS
    + """
, labelled AS (
  SELECT v.player_id, v.verdict = 'advantage_play' AS positive,
         coalesce(f.threshold, false) AS threshold, coalesce(f.ratio, false) AS ratio
  FROM verdicts v LEFT JOIN flags f USING (player_id)
  WHERE v.verdict IN ('advantage_play', 'cleared')
), confusion AS (
  SELECT 'threshold' AS rule,
         count(*) FILTER (WHERE threshold AND positive) AS tp,
         count(*) FILTER (WHERE threshold AND NOT positive) AS fp,
         count(*) FILTER (WHERE NOT threshold AND positive) AS fn,
         count(*) FILTER (WHERE NOT threshold AND NOT positive) AS tn
  FROM labelled
  UNION ALL
  SELECT 'ratio',
         count(*) FILTER (WHERE ratio AND positive), count(*) FILTER (WHERE ratio AND NOT positive),
         count(*) FILTER (WHERE NOT ratio AND positive), count(*) FILTER (WHERE NOT ratio AND NOT positive)
  FROM labelled
)
SELECT rule, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM confusion"""
)

APPROX_TOP_PLAYERS = """
SELECT CAST(row_number() OVER (ORDER BY total_est DESC, player_id) AS INTEGER) AS rank,
       player_id, total_est
FROM (SELECT player_id, CAST(sum(amount) AS BIGINT) AS total_est
      FROM (SELECT DISTINCT wager_id, player_id, amount FROM wagers
            WHERE player_id IS NOT NULL AND amount IS NOT NULL)
      GROUP BY player_id)
ORDER BY total_est DESC, player_id LIMIT 20"""

PLAYER_SESSIONS = """
WITH w AS (
  SELECT DISTINCT wager_id, player_id, table_id, placed_at, amount FROM wagers WHERE player_id IS NOT NULL
), s AS (
  SELECT *, CASE WHEN lag(placed_at) OVER o IS NULL
                   OR placed_at - lag(placed_at) OVER o > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS start
  FROM w WINDOW o AS (PARTITION BY player_id, table_id ORDER BY placed_at, wager_id)
), n AS (
  SELECT *, sum(start) OVER (PARTITION BY player_id, table_id ORDER BY placed_at, wager_id
                             ROWS UNBOUNDED PRECEDING) AS session_no
  FROM s
)
SELECT player_id, table_id, CAST(session_no AS BIGINT) AS session_no, min(placed_at) AS session_start,
       max(placed_at) AS session_end, count(*) AS n_bets,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount
FROM n GROUP BY player_id, table_id, session_no"""

_TEAM_PAIRS = """
spots AS (SELECT DISTINCT table_id, seq, player_id FROM wagers WHERE player_id IS NOT NULL),
pairs AS (
  SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS n_deals,
         count(DISTINCT a.table_id) AS n_tables
  FROM spots a JOIN spots b ON a.table_id = b.table_id AND a.seq = b.seq AND a.player_id < b.player_id
  GROUP BY ALL HAVING count(*) >= 50
)"""

TEAM_PLAY_PAIRS = "WITH " + _TEAM_PAIRS + "\nSELECT * FROM pairs"

COUNTER_RINGS = (
    "WITH RECURSIVE "
    + _TEAM_PAIRS
    + """
, edges AS (SELECT player_a AS s, player_b AS d FROM pairs UNION SELECT player_b, player_a FROM pairs)
, reach(node, comp) AS (
  SELECT s, s FROM edges
  UNION
  SELECT e.d, r.comp FROM reach r JOIN edges e ON e.s = r.node
)
, comps AS (SELECT node AS player_id, min(comp) AS ring_id FROM reach GROUP BY node)
"""
    + SCORED_TABLE_SCOPE.replace("WITH ", ", ", 1)
    + """
, alerted AS (SELECT player_id FROM scored GROUP BY player_id HAVING max(sus_actions) > 50)
, rings AS (
  SELECT ring_id, count(*) AS ring_size, count(a.player_id) AS n_alerted
  FROM comps c LEFT JOIN alerted a USING (player_id) GROUP BY ring_id HAVING count(a.player_id) > 0
)
SELECT c.player_id, c.ring_id, r.ring_size, r.n_alerted FROM comps c JOIN rings r USING (ring_id)"""
)
