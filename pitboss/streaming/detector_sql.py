"""Reference SQL (DuckDB dialect) for the streaming detector: the same rules with
rows taking effect in arrival order (arrived_at, seq, cards before bets, wager_id)."""

from pitboss.plans.detection_sql import DETECT_BATCH

_ARRIVAL_FEED = """
WITH cards AS (
  SELECT DISTINCT ON (seq) coalesce(table_id, 1) AS table_id, seq, face, arrived_at FROM dealt_cards
), bets AS (
  SELECT DISTINCT ON (wager_id) wager_id, table_id, seq, player_id, amount, arrived_at FROM wagers
  WHERE player_id IS NOT NULL AND amount IS NOT NULL
), feed AS (
  SELECT table_id, seq, 0 AS kind, CAST(NULL AS BIGINT) AS wager_id, CAST(NULL AS BIGINT) AS player_id,
         CAST(NULL AS BIGINT) AS amount, arrived_at,
         CASE WHEN face IN ('2', '3', '4', '5', '6') THEN 1
              WHEN face IN ('10', 'J', 'Q', 'K', 'A') THEN -1 ELSE 0 END AS weight
  FROM cards
  UNION ALL
  SELECT table_id, seq, 1, wager_id, player_id, amount, arrived_at, 0 FROM bets
), counted AS (
  SELECT *, CAST(sum(weight) OVER (PARTITION BY table_id ORDER BY arrived_at, seq, kind, wager_id
                 ROWS UNBOUNDED PRECEDING) AS BIGINT) AS table_count
  FROM feed
)"""

_STAMP_TABLE = """
, stamped AS (
  SELECT wager_id, table_id, seq, player_id, amount, arrived_at, table_count AS running_count
  FROM counted WHERE kind = 1
)"""

_STAMP_KEY = """
, latest AS (
  SELECT *, last_value(CASE WHEN kind = 0 THEN table_count END IGNORE NULLS)
              OVER (ORDER BY arrived_at, seq, kind, wager_id ROWS UNBOUNDED PRECEDING) AS latest_count
  FROM counted
), stamped AS (
  SELECT wager_id, table_id, seq, player_id, amount, arrived_at,
         CAST(CASE WHEN player_id = 1 THEN coalesce(latest_count, 0) ELSE 0 END AS BIGINT)
           AS running_count
  FROM latest WHERE kind = 1
)"""

_SCORE = """
, totals AS (
  SELECT *, CAST(sum(amount) OVER w AS BIGINT) AS total_bet, count(*) OVER w AS n_bets
  FROM stamped
  WINDOW w AS (PARTITION BY player_id ORDER BY arrived_at, seq, wager_id ROWS UNBOUNDED PRECEDING)
), flagged AS (
  SELECT *, (running_count < 10 AND avg_bet - amount >= 5)
         OR (running_count > 10 AND amount - avg_bet >= 5) AS is_suspicious
  FROM (SELECT *, total_bet // n_bets AS avg_bet FROM totals)
), scored AS (
  SELECT *, count(*) FILTER (WHERE is_suspicious) OVER w AS sus_actions,
            count(*) FILTER (WHERE NOT is_suspicious) OVER w AS non_sus_actions
  FROM flagged
  WINDOW w AS (PARTITION BY player_id ORDER BY arrived_at, seq, wager_id ROWS UNBOUNDED PRECEDING)
)"""

_SCORED_COLUMNS = """wager_id, table_id, seq, player_id, amount, running_count, total_bet,
  n_bets, avg_bet, is_suspicious, sus_actions, non_sus_actions"""

STREAM_DETECTOR = _ARRIVAL_FEED + _STAMP_TABLE + _SCORE + f"\nSELECT {_SCORED_COLUMNS} FROM scored"

DETECT_STREAM = (
    _ARRIVAL_FEED
    + _STAMP_TABLE
    + _SCORE
    + "\nSELECT wager_id, table_id, seq, player_id FROM scored WHERE sus_actions > 50"
)

DETECT_STREAM_KEY_SCOPE = (
    _ARRIVAL_FEED
    + _STAMP_KEY
    + _SCORE
    + "\nSELECT wager_id, table_id, seq, player_id FROM scored WHERE sus_actions > 50"
)

DETECT_INCREMENTAL = DETECT_STREAM

STREAM_LINES = (
    _ARRIVAL_FEED
    + _STAMP_TABLE
    + _SCORE
    + """
SELECT 'count' AS kind, 'Count: ' || table_count AS line FROM counted WHERE counted.kind = 0
UNION ALL
SELECT 'bet', 'Player ' || player_id || ' bets ' || amount FROM scored
UNION ALL
SELECT 'alert', '!!!!!!!!!! Player ' || player_id || ' IS CHEATING!!!!!!' FROM scored WHERE sus_actions > 50"""
)

STREAM_ALL_OUTPUTS = (
    _ARRIVAL_FEED
    + _STAMP_TABLE
    + _SCORE
    + """
SELECT 'count' AS kind, table_id, seq, wager_id, 'Count: ' || table_count AS text FROM counted WHERE counted.kind = 0
UNION ALL
SELECT 'bet', table_id, seq, wager_id, 'Player ' || player_id || ' bets ' || amount FROM scored
UNION ALL
SELECT 'alert', table_id, seq, wager_id, '!!!!!!!!!! Player ' || player_id || ' IS CHEATING!!!!!!'
FROM scored WHERE sus_actions > 50"""
)

CORRECT_ALERTS = f"""
SELECT wager_id, coalesce(b.table_id, s.table_id) AS table_id, coalesce(b.seq, s.seq) AS seq,
       coalesce(b.player_id, s.player_id) AS player_id,
       CASE WHEN s.seq IS NULL THEN 'missed' WHEN b.seq IS NULL THEN 'withdrawn' ELSE 'confirmed' END AS status
FROM ({DETECT_STREAM}) s FULL JOIN ({DETECT_BATCH}) b USING (wager_id)"""

STREAM_RUNNING_COUNT = (
    _ARRIVAL_FEED + "\nSELECT table_id, seq, table_count AS running_count FROM counted WHERE kind = 0"
)

CARD_STREAM = "SELECT DISTINCT table_id, seq, face FROM dealt_cards"

STREAM_INGEST_WAGERS = """
SELECT DISTINCT wager_id, table_id, seat, seq, player_id, amount, placed_at, arrived_at,
       CAST(timezone('UTC', placed_at) AS DATE) AS placed_date
FROM wagers WHERE amount IS NOT NULL"""

STREAM_TABLE_ACTIVITY = """
WITH ok AS (
  SELECT DISTINCT * FROM wagers WHERE arrived_at - placed_at <= INTERVAL 1 HOUR
)
SELECT table_id, date_trunc('hour', timezone('UTC', placed_at)) AT TIME ZONE 'UTC' AS window_start,
       count(*) AS n_bets, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount,
       count(DISTINCT player_id) AS n_players
FROM ok GROUP BY ALL"""
