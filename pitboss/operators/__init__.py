"""DataFrame -> DataFrame building blocks of the detector and its reports.

* ``ordered``: keyed running sums, as-of carry and previous value over an
  ordered log, with range splitting for hot keys and copy dropping inside the
  window sort.
* ``scoring``: card counts, bets stamped with a count (table or key scope) and
  per-player scoring.
* ``steps``: scoring step by step in arrival order, for daily runs and streams.
* ``shoes``: play against the count of each shoe, and the choice of its settings.
* ``following``: stretches of play that follow the count, by player or by seat, and called-in players.
* ``alerts``: threshold and ratio rules, first alerts, per-player summaries.
* ``reports``: data quality, shoe integrity and count analytics.
* ``truecount``: the shoe in play and its true count for every bet.
* ``profiles``: the player dimension, its history and point-in-time lookups.
* ``reviews``: surveillance verdicts against the alert rules.
* ``activity``: sessions and approximate floor-scale aggregates.
* ``teams``: team-play pairs and rings (connected components).
* ``learning``: player features, the counter classifier and style clusters.
"""
