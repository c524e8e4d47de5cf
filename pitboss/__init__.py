"""pitboss: card-counting detection on blackjack floor logs, built on Spark.

The library keeps a running high-low card count per gaming table, gives every
bet the count it was placed at, compares each stake with the player's own
running mean and raises alerts once a player has made too many suspicious
bets.  The same analysis runs as batch DataFrame jobs over recorded logs and
as Structured Streaming jobs over arriving files.

Modules:

* ``pitboss.model``      schemas of the logs and the detection rules
* ``pitboss.functions``  column expressions: card weights, stakes, suspicion, text lines
* ``pitboss.sources``    readers for the raw logs and the electronic-table feed
* ``pitboss.operators``  DataFrame -> DataFrame building blocks (ordered running sums,
                         as-of joins, scoring, alerts, reports)
* ``pitboss.plans``      whole jobs of the form ``job(spark, data_dir)``
* ``pitboss.streaming``  stateful streaming jobs
* ``pitboss.sinks``      text and table writers with retry-safe output
"""

from pitboss.model import Rules, Tuning

__all__ = ["Rules", "Tuning"]
