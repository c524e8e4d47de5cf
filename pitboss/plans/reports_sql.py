"""Reference SQL (DuckDB dialect) for the report jobs."""

from pitboss.plans.detection_sql import _INPUTS, _STAMP_TABLE

_CANONICAL = "('2', '3', '4', '5', '6', '7', '8', '9', '10', 'J', 'Q', 'K', 'A')"
_WEIGHT = """CASE WHEN {f} IN ('2', '3', '4', '5', '6') THEN 1
                  WHEN {f} IN ('10', 'J', 'Q', 'K', 'A') THEN -1 ELSE 0 END"""

FACE_QUALITY_REPORT = f"""
WITH odd AS (
  SELECT DISTINCT seq, source, face FROM dealt_cards
  WHERE face IS NULL OR face NOT IN {_CANONICAL}
), cleaned AS (
  SELECT *, upper(trim(regexp_replace(
    translate(face, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ　',
              '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz '),
    '^\\s+|\\s+$', '', 'g'))) AS c
  FROM odd
)
SELECT source, face, count(*) AS n_cards,
       CAST(CASE WHEN face IS NOT NULL AND c IN {_CANONICAL} THEN {_WEIGHT.format(f='c')} END AS INTEGER)
         AS weight_if_cleaned
FROM cleaned GROUP BY source, face, c"""

LATE_ARRIVALS = """
WITH c AS (
  SELECT DISTINCT seq, coalesce(table_id, 1) AS table_id, dealt_at AS t, arrived_at FROM dealt_cards
), b AS (
  SELECT DISTINCT wager_id, table_id, placed_at AS t, arrived_at FROM wagers
), rows AS (
  SELECT table_id, 0 AS kind, t, arrived_at FROM c
  UNION ALL SELECT table_id, 1, t, arrived_at FROM b
)
SELECT table_id, CAST(timezone('UTC', t) AS DATE) AS day,
       count(*) FILTER (WHERE kind = 0) AS n_cards,
       count(*) FILTER (WHERE kind = 0 AND arrived_at - t > INTERVAL 60 SECOND) AS n_late_cards,
       count(*) FILTER (WHERE kind = 1) AS n_bets,
       count(*) FILTER (WHERE kind = 1 AND arrived_at - t > INTERVAL 60 SECOND) AS n_late_bets,
       max(CAST(trunc((epoch_us(arrived_at) - epoch_us(t)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM rows GROUP BY ALL"""

DUPLICATE_DELIVERIES = """
WITH per AS (
  SELECT 'dealt_cards' AS log, CAST(timezone('UTC', arrived_at) AS DATE) AS day, count(*) AS n, any_value(versions) AS versions
  FROM dealt_cards JOIN (SELECT seq, count(DISTINCT dealt_cards) AS versions FROM dealt_cards GROUP BY ALL) USING (seq)
  GROUP BY day, seq
  UNION ALL
  SELECT 'wagers' AS log, CAST(timezone('UTC', arrived_at) AS DATE) AS day, count(*) AS n, any_value(versions) AS versions
  FROM wagers JOIN (SELECT wager_id, count(DISTINCT wagers) AS versions FROM wagers GROUP BY ALL) USING (wager_id)
  GROUP BY day, wager_id
  UNION ALL
  SELECT 'feed_messages' AS log, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS n, any_value(versions) AS versions
  FROM feed_messages JOIN (SELECT shard, pos, count(DISTINCT feed_messages) AS versions FROM feed_messages GROUP BY ALL) USING (shard, pos)
  GROUP BY day, shard, pos
)
SELECT log, day, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(n) - count(*) AS BIGINT) AS n_repeats,
       count(*) FILTER (WHERE versions > 1) AS n_conflicts
FROM per GROUP BY log, day"""

UNCARDED_PLAY = """
WITH w AS (SELECT DISTINCT wager_id, table_id, player_id, amount FROM wagers)
SELECT table_id, count(*) AS n_bets, count(*) FILTER (WHERE player_id IS NULL) AS n_uncarded,
       CAST(coalesce(sum(amount) FILTER (WHERE player_id IS NULL), 0) AS BIGINT) AS uncarded_amount,
       count(*) FILTER (WHERE player_id IS NULL) / count(*) AS uncarded_share
FROM w GROUP BY table_id"""

TABLE_LIMIT_VIOLATIONS = """
WITH w AS (SELECT DISTINCT wager_id, table_id, player_id, amount FROM wagers WHERE amount IS NOT NULL)
SELECT * FROM (
  SELECT w.wager_id, w.table_id, w.player_id, w.amount, f.min_bet, f.max_bet,
         CASE WHEN w.amount < f.min_bet THEN 'below_min'
              WHEN f.max_bet IS NOT NULL AND w.amount > f.max_bet THEN 'above_max' END AS violation
  FROM w JOIN floor_tables f USING (table_id))
WHERE violation IS NOT NULL"""

ORPHAN_WAGERS = """
WITH w AS (SELECT DISTINCT wager_id, table_id, seq FROM wagers),
first_card AS (SELECT coalesce(table_id, 1) AS table_id, min(seq) AS first_seq FROM dealt_cards GROUP BY 1)
SELECT * FROM (
  SELECT w.wager_id, w.table_id, w.seq,
         CASE WHEN w.table_id NOT IN (SELECT table_id FROM floor_tables) THEN 'unknown_table'
              WHEN fc.first_seq IS NULL OR fc.first_seq > w.seq THEN 'no_prior_card' END AS problem
  FROM w LEFT JOIN first_card fc USING (table_id))
WHERE problem IS NOT NULL"""

_SHOE_CARDS = """
cards AS (
  SELECT DISTINCT seq, shoe_id, coalesce(table_id, 1) AS table_id, face FROM dealt_cards
), shoe_table AS (
  SELECT shoe_id, arg_max(table_id, (n, -table_id)) AS table_id FROM (
    SELECT shoe_id, table_id, count(*) AS n FROM cards GROUP BY ALL) GROUP BY shoe_id
)"""

SHOE_SUMMARY = (
    "WITH "
    + _SHOE_CARDS
    + f"""
SELECT s.shoe_id, st.table_id, s.n_cards, s.shoe_count, s.first_seq, s.last_seq,
       CAST(f.decks * 52 AS BIGINT) AS shoe_size, s.n_cards = f.decks * 52 AS complete
FROM (SELECT shoe_id, count(*) AS n_cards, CAST(sum({_WEIGHT.format(f='face')}) AS BIGINT) AS shoe_count,
             min(seq) AS first_seq, max(seq) AS last_seq
      FROM cards GROUP BY shoe_id) s
JOIN shoe_table st USING (shoe_id)
LEFT JOIN floor_tables f ON f.table_id = st.table_id"""
)

SHOE_COMPOSITION_CHECK = (
    "WITH "
    + _SHOE_CARDS
    + f"""
SELECT c.shoe_id, st.table_id, c.face, c.n_seen, CAST(f.decks * 4 AS BIGINT) AS n_allowed
FROM (SELECT shoe_id, face, count(*) AS n_seen FROM cards WHERE face IN {_CANONICAL}
      GROUP BY shoe_id, face) c
JOIN shoe_table st USING (shoe_id)
JOIN floor_tables f ON f.table_id = st.table_id
WHERE c.n_seen > f.decks * 4"""
)

TABLE_COUNT_SUMMARY = f"""
WITH cards AS (
  SELECT DISTINCT seq, coalesce(table_id, 1) AS table_id, face FROM dealt_cards
), counts AS (
  SELECT table_id, seq, face,
         CAST(sum({_WEIGHT.format(f='face')}) OVER (PARTITION BY table_id ORDER BY seq
              ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_count
  FROM cards
)
SELECT table_id, count(*) AS n_cards, arg_max(running_count, seq) AS final_count,
       min(running_count) AS min_count, max(running_count) AS max_count,
       count(*) FILTER (WHERE running_count > 10) AS n_above_pivot,
       count(*) FILTER (WHERE face IS NULL OR face NOT IN {_CANONICAL}) AS n_unknown_faces
FROM counts GROUP BY table_id"""

RUNNING_COUNT_BY_SHOE = f"""
WITH cards AS (
  SELECT DISTINCT seq, coalesce(table_id, 1) AS table_id, shoe_id, face FROM dealt_cards
)
SELECT seq, table_id, shoe_id,
       CAST(sum({_WEIGHT.format(f='face')}) OVER (PARTITION BY shoe_id ORDER BY seq
            ROWS UNBOUNDED PRECEDING) AS BIGINT) AS shoe_count,
       CAST(sum({_WEIGHT.format(f='face')}) OVER (PARTITION BY table_id ORDER BY seq
            ROWS UNBOUNDED PRECEDING) AS BIGINT) AS table_count
FROM cards"""

_STAMPED = "WITH " + _INPUTS + _STAMP_TABLE

COUNT_DISTRIBUTION = (
    _STAMPED
    + """
SELECT table_id, running_count, count(*) AS n_bets, CAST(sum(amount) AS BIGINT) AS total_amount
FROM stamped GROUP BY table_id, running_count"""
)

BET_SPREAD_BY_COUNT = (
    _STAMPED
    + """
SELECT player_id, n_high, avg_high, n_low, avg_low,
       CASE WHEN avg_low <> 0 THEN avg_high / avg_low END AS spread
FROM (SELECT player_id,
             count(*) FILTER (WHERE running_count > 10) AS n_high,
             avg(amount) FILTER (WHERE running_count > 10) AS avg_high,
             count(*) FILTER (WHERE running_count < 10) AS n_low,
             avg(amount) FILTER (WHERE running_count < 10) AS avg_low
      FROM stamped GROUP BY player_id)"""
)

BET_COUNT_CORRELATION = (
    _STAMPED
    + """
SELECT player_id, count(*) AS n_bets,
       CASE WHEN count(*) >= 2 AND min(amount) <> max(amount)
                 AND min(running_count) <> max(running_count)
            THEN corr(amount, running_count) END AS corr
FROM stamped GROUP BY player_id"""
)

STRATEGY_MATCH_RATE = (
    _STAMPED
    + """
, ruled AS (
  SELECT s.*, CASE WHEN s.running_count < 5 THEN f.min_bet
                   ELSE (f.min_bet * s.running_count) // 5 END AS raw_stake, f.max_bet
  FROM stamped s JOIN floor_tables f USING (table_id)
)
SELECT player_id, count(*) AS n_bets,
       count(*) FILTER (WHERE amount = CASE WHEN max_bet IS NOT NULL AND raw_stake > max_bet
                                            THEN max_bet ELSE raw_stake END) AS n_match,
       n_match / n_bets AS match_rate
FROM ruled GROUP BY player_id"""
)

TRUE_COUNT_BETS = f"""
WITH cards AS (
  SELECT DISTINCT seq, coalesce(table_id, 1) AS table_id, shoe_id, face FROM dealt_cards
), counted AS (
  SELECT table_id, seq, shoe_id,
         CAST(sum({_WEIGHT.format(f='face')}) OVER (PARTITION BY table_id ORDER BY seq
              ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_count,
         CAST(sum({_WEIGHT.format(f='face')}) OVER (PARTITION BY shoe_id ORDER BY seq
              ROWS UNBOUNDED PRECEDING) AS BIGINT) AS shoe_count,
         count(*) OVER (PARTITION BY shoe_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cards_dealt
  FROM cards
), bets AS (
  SELECT DISTINCT wager_id, table_id, seq, player_id, amount FROM wagers
  WHERE player_id IS NOT NULL AND amount IS NOT NULL
), stamped AS (
  SELECT b.*, coalesce(c.running_count, 0) AS running_count, c.shoe_id, c.shoe_count, c.cards_dealt
  FROM bets b ASOF LEFT JOIN counted c ON b.table_id = c.table_id AND b.seq >= c.seq
)
SELECT s.wager_id, s.table_id, s.seq, s.player_id, s.amount, s.running_count, s.shoe_id, s.shoe_count,
       s.cards_dealt, (f.decks * 52 - s.cards_dealt) / 52.0 AS decks_left,
       s.shoe_count / greatest((f.decks * 52 - s.cards_dealt) / 52.0, 0.5) AS true_count
FROM stamped s LEFT JOIN floor_tables f USING (table_id)"""
