"""Reference SQL (DuckDB) of the jobs that follow each shoe on its own."""

_COUNTED = """
cards AS (
  SELECT seq, shoe_id, CASE WHEN face IN ('2', '3', '4', '5', '6') THEN 1
                            WHEN face IN ('10', 'J', 'Q', 'K', 'A') THEN -1 ELSE 0 END AS weight
  FROM (SELECT DISTINCT seq, shoe_id, face FROM dealt_cards)
), counted AS (
  SELECT seq, shoe_id, CAST(sum(weight) OVER w AS BIGINT) AS shoe_count, count(*) OVER w AS position
  FROM cards WINDOW w AS (PARTITION BY shoe_id ORDER BY seq)
), known AS (SELECT DISTINCT wager_id, shoe_id FROM wager_shoes WHERE shoe_id IS NOT NULL)"""

_AVERAGED = f"""
WITH {_COUNTED}, bets AS (
  SELECT b.wager_id, b.table_id, b.seq, b.player_id, k.shoe_id, 10 * b.amount // f.min_bet AS stake
  FROM (SELECT DISTINCT wager_id, table_id, seq, player_id, amount FROM wagers
        WHERE player_id IS NOT NULL AND amount IS NOT NULL) b
  JOIN floor_tables f ON f.table_id = b.table_id AND f.min_bet > 0
  LEFT JOIN known k ON k.wager_id = b.wager_id
), seen AS (
  SELECT b.*, coalesce(c.shoe_count, 0) AS shoe_count
  FROM bets b ASOF LEFT JOIN counted c ON b.shoe_id = c.shoe_id AND b.seq >= c.seq
), averaged AS (
  SELECT *, CAST(sum(stake) OVER w // count(*) OVER w AS BIGINT) AS recent_avg FROM seen
  WINDOW w AS (PARTITION BY player_id ORDER BY seq, table_id, wager_id ROWS 99 PRECEDING)
)"""

DETECT_SHOE_COUNT = f"""{_AVERAGED}, judged AS (
  SELECT *, (shoe_count < 10 AND recent_avg - stake >= 5) OR (shoe_count > 10 AND stake - recent_avg >= 5) AS is_suspicious
  FROM averaged
), tallied AS (
  SELECT *, count(*) FILTER (WHERE is_suspicious) OVER (
    PARTITION BY player_id ORDER BY seq, table_id, wager_id ROWS 99 PRECEDING) AS recent_sus
  FROM judged
)
SELECT wager_id, table_id, seq, player_id, shoe_count, stake, recent_avg, is_suspicious, recent_sus,
       recent_sus > 50 AS is_alert
FROM tallied"""

TUNE_DETECTOR = f"""{_AVERAGED}, settings AS (
  SELECT "pivot", margin FROM unnest([5, 10, 15]) p("pivot"), unnest([5, 10, 15]) m(margin)
), tallied AS (
  SELECT "pivot", margin, player_id, count(*) FILTER (
    WHERE (shoe_count < "pivot" AND recent_avg - stake >= margin) OR (shoe_count > "pivot" AND stake - recent_avg >= margin)
  ) OVER (PARTITION BY "pivot", margin, player_id ORDER BY seq, table_id, wager_id ROWS 99 PRECEDING) AS recent_sus
  FROM averaged, settings
), highest AS (SELECT "pivot", margin, player_id, max(recent_sus) AS most FROM tallied GROUP BY ALL
), verdicts AS (
  SELECT player_id, verdict = 'advantage_play' AS counter FROM case_reviews WHERE verdict IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY closed_at DESC NULLS LAST, review_id DESC) = 1 AND verdict <> 'inconclusive'
), judged AS (
  SELECT s."pivot", s.margin, threshold, counter, coalesce(h.most > threshold, false) AS flagged
  FROM settings s CROSS JOIN unnest([10, 20, 30, 40, 50]) t(threshold) LEFT JOIN verdicts v ON true
  LEFT JOIN highest h ON h."pivot" = s."pivot" AND h.margin = s.margin AND h.player_id = v.player_id
), confusion AS (
  SELECT CAST("pivot" AS BIGINT) AS "pivot", CAST(margin AS BIGINT) AS margin, CAST(threshold AS BIGINT) AS threshold,
         count(*) FILTER (WHERE flagged AND counter) AS tp, count(*) FILTER (WHERE flagged AND NOT counter) AS fp,
         count(*) FILTER (WHERE NOT flagged AND counter) AS fn, count(*) FILTER (WHERE NOT flagged AND NOT counter) AS tn
  FROM judged GROUP BY ALL
)
SELECT *, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall FROM confusion"""

SHOE_PENETRATION_REPORT = f"""
WITH {_COUNTED}, tables AS (
  SELECT shoe_id, arg_max(table_id, (n, -table_id)) AS table_id, CAST(sum(n) AS BIGINT) AS n_cards FROM (
    SELECT shoe_id, coalesce(table_id, 1) AS table_id, count(DISTINCT seq) AS n FROM dealt_cards GROUP BY ALL)
  GROUP BY shoe_id
), sized AS (
  SELECT t.*, f.decks * 52 AS shoe_size FROM tables t LEFT JOIN floor_tables f USING (table_id)
)
SELECT shoe_id, position // 52 AS decks_dealt,
       CASE WHEN shoe_size > position
            THEN CAST(trunc(52.0 * shoe_count / (shoe_size - position)) AS BIGINT) END AS true_count,
       count(*) AS n_at_count, table_id, n_cards, shoe_size,
       CAST(n_cards AS DOUBLE) / nullif(shoe_size, 0) AS penetration
FROM counted JOIN sized USING (shoe_id)
GROUP BY ALL"""

BACK_COUNTING_REPORT = f"""
WITH {_COUNTED}, bets AS (
  SELECT b.player_id, k.shoe_id, b.seq
  FROM (SELECT DISTINCT wager_id, player_id, seq FROM wagers WHERE player_id IS NOT NULL) b JOIN known k USING (wager_id)
), played AS (
  SELECT b.player_id, b.shoe_id, c.shoe_count
  FROM bets b ASOF JOIN counted c ON b.shoe_id = c.shoe_id AND b.seq >= c.seq
), bet AS (
  SELECT player_id, count(*) AS n_bets, count(DISTINCT shoe_id) AS n_shoes, avg(shoe_count) AS mean_played
  FROM played GROUP BY player_id
), dealt AS (
  SELECT p.player_id, avg(c.shoe_count) AS mean_dealt
  FROM (SELECT DISTINCT player_id, shoe_id FROM played) p JOIN counted c USING (shoe_id) GROUP BY p.player_id
)
SELECT player_id, n_bets, n_shoes, mean_played, mean_dealt, mean_played - mean_dealt AS advantage
FROM bet JOIN dealt USING (player_id)"""


# Bets of ``play`` with a score: 1 at the counting stake, -1 off it, 0 where the count tells nothing.
_FOLLOWED = """
staked AS (
  SELECT p.*, k.shoe_id, f.min_bet, f.max_bet FROM play p
  LEFT JOIN floor_tables f ON f.table_id = p.table_id AND f.min_bet > 0
  LEFT JOIN known k ON k.wager_id = p.wager_id
), against AS (
  SELECT s.*, least(min_bet * coalesce(c.shoe_count, 0) // 5, max_bet) AS counting
  FROM staked s ASOF LEFT JOIN counted c ON s.shoe_id = c.shoe_id AND s.seq >= c.seq
), followed AS (
  SELECT *, CASE WHEN counting > min_bet AND amount IS NOT NULL THEN if(amount = counting, 1, -1) ELSE 0 END AS score
  FROM against
)"""

COUNTING_STRETCHES = f"""
WITH {_COUNTED}, play AS (
  SELECT DISTINCT wager_id, table_id, seq, player_id, amount, placed_at FROM wagers
  WHERE player_id IS NOT NULL AND amount IS NOT NULL
), {_FOLLOWED}, summed AS (
  SELECT player_id, wager_id, placed_at, row_number() OVER w AS n, sum(score) OVER w AS total, total - score AS before
  FROM followed WHERE score <> 0 WINDOW w AS (PARTITION BY player_id ORDER BY seq, table_id, wager_id)
), ends AS (
  SELECT * FROM (SELECT *, min(before) OVER (PARTITION BY player_id ORDER BY n) AS lowest FROM summed)
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY total - lowest DESC, n) = 1
)
SELECT e.player_id, CAST(e.total - e.lowest AS BIGINT) AS score, e.n - max(s.n) + 1 AS n_bets,
       arg_max(s.wager_id, s.n) AS first_wager_id, e.wager_id AS last_wager_id,
       arg_max(s.placed_at, s.n) AS started_at, e.placed_at AS ended_at
FROM ends e JOIN summed s ON s.player_id = e.player_id AND s.n <= e.n AND s.before = e.lowest
WHERE e.total > e.lowest
GROUP BY e.player_id, e.total, e.lowest, e.n, e.wager_id, e.placed_at"""

UNCARDED_COUNTERS = f"""
WITH {_COUNTED}, seated AS (
  SELECT DISTINCT wager_id, table_id, seat, seq, player_id, amount, placed_at FROM wagers WHERE seat IS NOT NULL
), started AS (
  SELECT *, coalesce(lag(player_id IS NULL AND placed_at IS NOT NULL) OVER w
                     AND placed_at - lag(placed_at) OVER w <= INTERVAL 30 MINUTE, false) AS goes_on
  FROM seated WINDOW w AS (PARTITION BY table_id, seat ORDER BY seq, wager_id)
), play AS (
  SELECT * FROM (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (
    PARTITION BY table_id, seat ORDER BY seq, wager_id ROWS UNBOUNDED PRECEDING) AS sitting FROM started)
  WHERE player_id IS NULL
), {_FOLLOWED}, summed AS (
  SELECT *, sum(score) OVER (PARTITION BY table_id, seat, sitting ORDER BY seq, wager_id) AS total FROM followed
), gained AS (
  SELECT *, total - min(total - score) OVER (PARTITION BY table_id, seat, sitting ORDER BY seq, wager_id) AS gain FROM summed
)
SELECT arg_min(wager_id, (seq, wager_id)) AS first_wager_id, table_id, seat,
       arg_min(placed_at, (seq, wager_id)) AS started_at, arg_max(placed_at, (seq, wager_id)) AS ended_at,
       count(*) AS n_bets, CAST(sum(amount) AS BIGINT) AS total_amount, CAST(max(gain) AS BIGINT) AS score
FROM gained GROUP BY table_id, seat, sitting HAVING max(gain) > 0"""

CALLED_IN_PLAYERS = f"""
WITH {_COUNTED}, bets AS (
  SELECT b.wager_id, b.seq, b.player_id, k.shoe_id, 10 * b.amount // f.min_bet AS stake
  FROM (SELECT DISTINCT wager_id, table_id, seq, player_id, amount FROM wagers
        WHERE player_id IS NOT NULL AND amount IS NOT NULL) b
  JOIN floor_tables f ON f.table_id = b.table_id AND f.min_bet > 0 JOIN known k ON k.wager_id = b.wager_id
), joined AS (
  SELECT j.*, coalesce(c.shoe_count, 0) AS shoe_count FROM (
    SELECT * FROM bets QUALIFY row_number() OVER (PARTITION BY shoe_id, player_id ORDER BY seq, wager_id) = 1) j
  ASOF LEFT JOIN counted c ON j.shoe_id = c.shoe_id AND j.seq >= c.seq
), met AS (
  SELECT b.player_id AS caller_id, j.player_id, j.shoe_id,
         j.shoe_count > 10 AND j.stake - arg_max(b.stake, (b.seq, b.wager_id)) >= 5 AS called
  FROM joined j JOIN bets b ON b.shoe_id = j.shoe_id AND b.seq < j.seq AND b.player_id <> j.player_id
  GROUP BY b.player_id, j.player_id, j.shoe_id, j.shoe_count, j.stake
)
SELECT caller_id, player_id, count(*) AS n_joins, count(*) FILTER (WHERE called) AS n_calls
FROM met GROUP BY caller_id, player_id HAVING n_calls > 0"""
