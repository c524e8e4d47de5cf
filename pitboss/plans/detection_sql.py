"""Reference SQL (DuckDB dialect) stating what the detection jobs return.

Each constant is a complete query over views named after the logs
(``dealt_cards``, ``wagers``, ...).  The SQL uses DuckDB's ``ASOF JOIN``, an
independent formulation of the union-and-window plans the jobs run on Spark;
the test suite compares the two.
"""

# Cards once per seq on their table, bets once per wager with player and amount.
_INPUTS = """
cards AS (
  SELECT DISTINCT ON (seq) coalesce(table_id, 1) AS table_id, seq, face
  FROM dealt_cards
), counts AS (
  SELECT table_id, seq,
         CAST(sum(CASE WHEN face IN ('2', '3', '4', '5', '6') THEN 1
                       WHEN face IN ('10', 'J', 'Q', 'K', 'A') THEN -1 ELSE 0 END)
              OVER (PARTITION BY table_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT)
           AS running_count
  FROM cards
), bets AS (
  SELECT DISTINCT ON (wager_id) wager_id, table_id, seq, player_id, amount, placed_at
  FROM wagers
  WHERE player_id IS NOT NULL AND amount IS NOT NULL
)"""

_STAMP_TABLE = """
, stamped AS (
  SELECT b.*, coalesce(c.running_count, 0) AS running_count
  FROM bets b ASOF LEFT JOIN counts c ON b.table_id = c.table_id AND b.seq >= c.seq
)"""

_STAMP_KEY = """
, stamped AS (
  SELECT b.*, CAST(coalesce(c.running_count, 0) AS BIGINT) AS running_count
  FROM bets b ASOF LEFT JOIN (SELECT 1 AS count_key, seq, running_count FROM counts) c
    ON b.player_id = c.count_key AND b.seq >= c.seq
)"""

_SCORE = """
, totals AS (
  SELECT *, CAST(sum(amount) OVER w AS BIGINT) AS total_bet, count(*) OVER w AS n_bets
  FROM stamped
  WINDOW w AS (PARTITION BY player_id ORDER BY seq, table_id, wager_id ROWS UNBOUNDED PRECEDING)
), flagged AS (
  SELECT *, (running_count < 10 AND avg_bet - amount >= 5)
         OR (running_count > 10 AND amount - avg_bet >= 5) AS is_suspicious
  FROM (SELECT *, total_bet // n_bets AS avg_bet FROM totals)
), scored AS (
  SELECT *, count(*) FILTER (WHERE is_suspicious) OVER w AS sus_actions,
            count(*) FILTER (WHERE NOT is_suspicious) OVER w AS non_sus_actions
  FROM flagged
  WINDOW w AS (PARTITION BY player_id ORDER BY seq, table_id, wager_id ROWS UNBOUNDED PRECEDING)
)"""

_SCORED_COLUMNS = """wager_id, table_id, seq, player_id, amount, running_count, total_bet,
  n_bets, avg_bet, is_suspicious, sus_actions, non_sus_actions"""

SCORED_TABLE_SCOPE = "WITH " + _INPUTS + _STAMP_TABLE + _SCORE
SCORED_KEY_SCOPE = "WITH " + _INPUTS + _STAMP_KEY + _SCORE

SCORED_BETS = SCORED_TABLE_SCOPE + f"\nSELECT {_SCORED_COLUMNS} FROM scored"

SCORED_BETS_KEY_SCOPE = SCORED_KEY_SCOPE + f"\nSELECT {_SCORED_COLUMNS} FROM scored"

DETECT_BATCH = (
    SCORED_TABLE_SCOPE
    + "\nSELECT wager_id, table_id, seq, player_id FROM scored WHERE sus_actions > 50"
)

DETECT_BATCH_KEY_SCOPE = (
    SCORED_KEY_SCOPE
    + "\nSELECT wager_id, table_id, seq, player_id FROM scored WHERE sus_actions > 50"
)

THRESHOLD_ALERTS = DETECT_BATCH

RATIO_ALERTS = (
    SCORED_TABLE_SCOPE
    + """
SELECT wager_id, table_id, seq, player_id, n_bets, sus_actions FROM scored
WHERE n_bets > 50 AND 2 * sus_actions > n_bets"""
)

PLAYER_TRACE = (
    SCORED_TABLE_SCOPE
    + """
SELECT table_id, seq, wager_id, player_id, avg_bet, sus_actions, non_sus_actions FROM scored"""
)

SUSPICIOUS_BET = (
    SCORED_TABLE_SCOPE
    + "\nSELECT wager_id, running_count, avg_bet, amount, is_suspicious FROM scored"
)

RUNNING_ACTION_TALLIES = (
    SCORED_TABLE_SCOPE
    + "\nSELECT wager_id, player_id, sus_actions, non_sus_actions FROM scored"
)

RUNNING_BET_TOTALS = (
    "WITH "
    + _INPUTS
    + """
SELECT wager_id, player_id, seq, amount,
       CAST(sum(amount) OVER w AS BIGINT) AS total_bet, count(*) OVER w AS n_bets
FROM bets
WINDOW w AS (PARTITION BY player_id ORDER BY seq, table_id, wager_id ROWS UNBOUNDED PRECEDING)"""
)

RUNNING_AVG_BET = (
    "WITH "
    + _INPUTS
    + """
SELECT wager_id, player_id, amount,
       CAST(sum(amount) OVER w AS BIGINT) // count(*) OVER w AS avg_bet
FROM bets
WINDOW w AS (PARTITION BY player_id ORDER BY seq, table_id, wager_id ROWS UNBOUNDED PRECEDING)"""
)

RUNNING_COUNT = "WITH " + _INPUTS + "\nSELECT table_id, seq, running_count FROM counts"

ASOF_COUNT_BY_TABLE = (
    "WITH "
    + _INPUTS
    + _STAMP_TABLE
    + "\nSELECT wager_id, table_id, seq, player_id, amount, running_count FROM stamped"
)

ASOF_COUNT_BY_KEY = (
    "WITH "
    + _INPUTS
    + _STAMP_KEY
    + "\nSELECT wager_id, table_id, seq, player_id, amount, running_count FROM stamped"
)

STRATEGY_BETS = (
    "WITH "
    + _INPUTS
    + """
SELECT table_id, seq, CAST(1 AS BIGINT) AS player_id,
       CAST(CASE WHEN running_count < 5 THEN 10 ELSE (10 * running_count) // 5 END AS BIGINT)
         AS amount
FROM counts"""
)

HI_LO_VALUE = """
SELECT DISTINCT seq, face,
       CAST(CASE WHEN face IN ('2', '3', '4', '5', '6') THEN 1
                 WHEN face IN ('10', 'J', 'Q', 'K', 'A') THEN -1 ELSE 0 END AS INTEGER) AS weight
FROM dealt_cards"""

DEFAULT_TABLE_KEY = """
SELECT DISTINCT seq, coalesce(table_id, 1) AS table_id, face FROM dealt_cards"""

CARD_SCAN = "SELECT DISTINCT table_id, seq, face FROM dealt_cards"

BET_SCAN = """
SELECT DISTINCT wager_id, table_id, seq, player_id, amount FROM wagers
WHERE player_id IS NOT NULL AND amount IS NOT NULL"""

CONNECT_STREAMS = (
    "WITH "
    + _INPUTS
    + """
SELECT table_id AS conn_key, 0 AS kind, table_id, seq, running_count,
       CAST(NULL AS BIGINT) AS player_id, CAST(NULL AS BIGINT) AS amount,
       CAST(NULL AS BIGINT) AS wager_id
FROM counts
UNION ALL
SELECT table_id, 1, table_id, seq, NULL, player_id, amount, wager_id FROM bets"""
)

COUNT_LINES = (
    "WITH " + _INPUTS + "\nSELECT table_id, seq, 'Count: ' || running_count AS line FROM counts"
)

BET_LINES = """
SELECT DISTINCT wager_id, table_id, seq, 'Player ' || player_id || ' bets ' || amount AS line
FROM wagers WHERE player_id IS NOT NULL AND amount IS NOT NULL"""

ALERT_LINES = (
    SCORED_TABLE_SCOPE
    + """
SELECT wager_id, table_id, seq, '!!!!!!!!!! Player ' || player_id || ' IS CHEATING!!!!!!' AS line
FROM scored WHERE sus_actions > 50"""
)

MULTI_SINK = (
    SCORED_TABLE_SCOPE
    + """
SELECT 'count' AS kind, table_id, seq, CAST(NULL AS BIGINT) AS wager_id,
       'Count: ' || running_count AS text
FROM counts
UNION ALL
SELECT 'bet', table_id, seq, wager_id, 'Player ' || player_id || ' bets ' || amount FROM scored
UNION ALL
SELECT 'alert', table_id, seq, wager_id, '!!!!!!!!!! Player ' || player_id || ' IS CHEATING!!!!!!'
FROM scored WHERE sus_actions > 50"""
)

FIRST_ALERT_PER_PLAYER = (
    SCORED_TABLE_SCOPE
    + """
, alerting AS (SELECT * FROM scored WHERE sus_actions > 50)
SELECT player_id,
       arg_min(wager_id, (seq, table_id, wager_id)) AS wager_id,
       arg_min(table_id, (seq, table_id, wager_id)) AS table_id,
       min(seq) AS seq,
       arg_min(placed_at, (seq, table_id, wager_id)) AS first_alert_at,
       arg_min(n_bets, (seq, table_id, wager_id)) AS n_bets_before_alert,
       count(*) AS n_alerts
FROM alerting GROUP BY player_id"""
)

PLAYER_ALERT_SUMMARY = (
    SCORED_TABLE_SCOPE
    + """
SELECT player_id,
       arg_max(n_bets, (seq, table_id, wager_id)) AS n_bets,
       arg_max(sus_actions, (seq, table_id, wager_id)) AS sus_actions,
       CAST(arg_max(sus_actions, (seq, table_id, wager_id)) AS DOUBLE)
         / arg_max(n_bets, (seq, table_id, wager_id)) AS sus_share,
       arg_max(avg_bet, (seq, table_id, wager_id)) AS avg_bet,
       count(DISTINCT table_id) AS n_tables,
       min(seq) FILTER (WHERE sus_actions > 50) AS first_alert_seq,
       count(*) FILTER (WHERE sus_actions > 50) AS n_alerts
FROM scored GROUP BY player_id"""
)

DAILY_ALERT_COUNTS = (
    SCORED_TABLE_SCOPE
    + """
, alerting AS (
  SELECT *, CAST(timezone('UTC', placed_at) AS DATE) AS day FROM scored WHERE sus_actions > 50
), firsts AS (
  SELECT player_id, arg_min(day, (seq, table_id, wager_id)) AS day FROM alerting GROUP BY player_id
)
SELECT a.day, count(*) AS n_alerts, count(DISTINCT a.player_id) AS n_players,
       coalesce(any_value(f.n_new), 0) AS n_new_players
FROM alerting a
LEFT JOIN (SELECT day, count(*) AS n_new FROM firsts GROUP BY day) f ON a.day = f.day
GROUP BY a.day"""
)
