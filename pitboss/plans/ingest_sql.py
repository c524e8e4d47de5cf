"""Reference SQL (DuckDB dialect) for the ingest jobs."""

INGEST_DEALT_CARDS = """
SELECT DISTINCT seq, table_id, shoe_id, face,
       coalesce(face IN ('2', '3', '4', '5', '6', '7', '8', '9', '10', 'J', 'Q', 'K', 'A'), false)
         AS face_ok,
       CAST(CASE WHEN face IN ('2', '3', '4', '5', '6') THEN 1
                 WHEN face IN ('10', 'J', 'Q', 'K', 'A') THEN -1 ELSE 0 END AS INTEGER) AS weight,
       dealt_at, arrived_at, source, CAST(timezone('UTC', dealt_at) AS DATE) AS dealt_date
FROM dealt_cards WHERE seq IS NOT NULL AND dealt_at IS NOT NULL"""

INGEST_WAGERS = """
SELECT DISTINCT wager_id, table_id, seat, seq, player_id, amount, placed_at, arrived_at,
       CAST(timezone('UTC', placed_at) AS DATE) AS placed_date
FROM wagers WHERE amount IS NOT NULL"""

# Every card or bet message once per (shard, pos) with its quarantine reason.
_CLASSIFIED = """
WITH msgs AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM (
    SELECT DISTINCT ON (shard, pos) * FROM feed_messages WHERE topic <> 'etable.heartbeat')
), typed AS (
  SELECT *,
    j IS NOT NULL AND json_type(j) = 'OBJECT' AS is_object,
    coalesce(json_type(j, '$.table'), 'NULL') AS t_table,
    coalesce(json_type(j, '$.seq'), 'NULL') AS t_seq,
    coalesce(json_type(j, '$.face'), 'NULL') AS t_face,
    coalesce(json_type(j, '$.shoe'), 'NULL') AS t_shoe,
    coalesce(json_type(j, '$.dealt_at'), 'NULL') AS t_dealt,
    coalesce(json_type(j, '$.wager'), 'NULL') AS t_wager,
    coalesce(json_type(j, '$.player'), 'NULL') AS t_player,
    coalesce(json_type(j, '$.amount'), 'NULL') AS t_amount,
    coalesce(json_type(j, '$.placed_at'), 'NULL') AS t_placed,
    TRY_CAST(json_extract_string(j, '$.dealt_at') AS TIMESTAMPTZ) AS dealt_ts,
    TRY_CAST(json_extract_string(j, '$.placed_at') AS TIMESTAMPTZ) AS placed_ts
  FROM msgs
), classified AS (
  SELECT *,
    CASE
      WHEN topic NOT IN ('etable.cards', 'etable.bets') THEN 'unknown_topic'
      WHEN NOT is_object THEN 'malformed'
      WHEN topic = 'etable.cards' AND 'NULL' IN (t_table, t_seq, t_dealt) THEN 'missing_field'
      WHEN topic = 'etable.bets' AND 'NULL' IN (t_wager, t_table, t_seq, t_amount, t_placed)
        THEN 'missing_field'
      WHEN topic = 'etable.cards' AND (
        t_table NOT IN ('BIGINT', 'UBIGINT') OR t_seq NOT IN ('BIGINT', 'UBIGINT')
        OR t_face NOT IN ('VARCHAR', 'NULL') OR t_shoe NOT IN ('BIGINT', 'UBIGINT', 'NULL')
        OR t_dealt <> 'VARCHAR' OR dealt_ts IS NULL) THEN 'bad_type'
      WHEN topic = 'etable.bets' AND (
        t_wager NOT IN ('BIGINT', 'UBIGINT') OR t_table NOT IN ('BIGINT', 'UBIGINT')
        OR t_seq NOT IN ('BIGINT', 'UBIGINT') OR t_amount NOT IN ('BIGINT', 'UBIGINT')
        OR t_player NOT IN ('BIGINT', 'UBIGINT', 'NULL')
        OR t_placed <> 'VARCHAR' OR placed_ts IS NULL) THEN 'bad_type'
    END AS reason
  FROM typed
)"""

FEED_QUARANTINE = (
    _CLASSIFIED + "\nSELECT shard, pos, topic, reason, payload FROM classified WHERE reason IS NOT NULL"
)

_FEED_CARDS = """
, feed_cards AS (
  SELECT seq, table_id, face, shoe_id, dealt_at, shard, pos, received_at FROM (
    SELECT CAST(json_extract(j, '$.seq') AS BIGINT) AS seq,
           CAST(json_extract(j, '$.table') AS BIGINT) AS table_id,
           json_extract_string(j, '$.face') AS face,
           CAST(json_extract(j, '$.shoe') AS BIGINT) AS shoe_id,
           dealt_ts AS dealt_at, shard, pos, received_at,
           row_number() OVER (PARTITION BY CAST(json_extract(j, '$.seq') AS BIGINT)
                              ORDER BY received_at, shard, pos) AS rn
    FROM classified WHERE topic = 'etable.cards' AND reason IS NULL)
  WHERE rn = 1
)"""

_FEED_BETS = """
, feed_bets AS (
  SELECT wager_id, table_id, seq, player_id, amount, placed_at, shard, pos, received_at FROM (
    SELECT CAST(json_extract(j, '$.wager') AS BIGINT) AS wager_id,
           CAST(json_extract(j, '$.table') AS BIGINT) AS table_id,
           CAST(json_extract(j, '$.seq') AS BIGINT) AS seq,
           CAST(json_extract(j, '$.player') AS BIGINT) AS player_id,
           CAST(json_extract(j, '$.amount') AS BIGINT) AS amount,
           placed_ts AS placed_at, shard, pos, received_at,
           row_number() OVER (PARTITION BY CAST(json_extract(j, '$.wager') AS BIGINT)
                              ORDER BY received_at, shard, pos) AS rn
    FROM classified WHERE topic = 'etable.bets' AND reason IS NULL)
  WHERE rn = 1
)"""

INGEST_FEED_CARDS = _CLASSIFIED + _FEED_CARDS + "\nSELECT * FROM feed_cards"

INGEST_FEED_BETS = _CLASSIFIED + _FEED_BETS + "\nSELECT * FROM feed_bets"

DETECT_FEED_BATCH = (
    _CLASSIFIED
    + _FEED_CARDS
    + _FEED_BETS
    + """
, counts AS (
  SELECT table_id, seq,
         CAST(sum(CASE WHEN face IN ('2', '3', '4', '5', '6') THEN 1
                       WHEN face IN ('10', 'J', 'Q', 'K', 'A') THEN -1 ELSE 0 END)
              OVER (PARTITION BY table_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT)
           AS running_count
  FROM (SELECT coalesce(table_id, 1) AS table_id, seq, face FROM feed_cards)
), stamped AS (
  SELECT b.wager_id, b.table_id, b.seq, b.player_id, b.amount,
         coalesce(c.running_count, 0) AS running_count
  FROM (SELECT * FROM feed_bets WHERE player_id IS NOT NULL AND amount IS NOT NULL) b
  ASOF LEFT JOIN counts c ON b.table_id = c.table_id AND b.seq >= c.seq
), totals AS (
  SELECT *, CAST(sum(amount) OVER w AS BIGINT) AS total_bet, count(*) OVER w AS n_bets
  FROM stamped
  WINDOW w AS (PARTITION BY player_id ORDER BY seq, table_id, wager_id ROWS UNBOUNDED PRECEDING)
), flagged AS (
  SELECT *, (running_count < 10 AND avg_bet - amount >= 5)
         OR (running_count > 10 AND amount - avg_bet >= 5) AS is_suspicious
  FROM (SELECT *, total_bet // n_bets AS avg_bet FROM totals)
), scored AS (
  SELECT *, count(*) FILTER (WHERE is_suspicious) OVER w AS sus_actions
  FROM flagged
  WINDOW w AS (PARTITION BY player_id ORDER BY seq, table_id, wager_id ROWS UNBOUNDED PRECEDING)
)
SELECT wager_id, table_id, seq, player_id FROM scored WHERE sus_actions > 50"""
)

UNION_BETS = (
    _CLASSIFIED
    + _FEED_BETS
    + """
SELECT 'live' AS source, wager_id, table_id, seq, player_id, amount FROM (
  SELECT DISTINCT wager_id, table_id, seq, player_id, amount FROM wagers
  WHERE player_id IS NOT NULL AND amount IS NOT NULL)
UNION ALL
SELECT 'feed', wager_id, table_id, seq, player_id, amount FROM feed_bets
WHERE player_id IS NOT NULL AND amount IS NOT NULL"""
)

STREAM_FEED_PARSE = (
    _CLASSIFIED
    + _FEED_CARDS
    + _FEED_BETS
    + """
SELECT 'card' AS kind, seq AS id, table_id, seq, shard, pos FROM feed_cards
UNION ALL
SELECT 'bet', wager_id, table_id, seq, shard, pos FROM feed_bets"""
)
