"""Whole jobs over a folder of floor logs: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds one Parquet table per log (``dealt_cards.parquet``,
``wagers.parquet``, ``floor_tables.parquet``, ``feed_messages.parquet``,
``player_updates.parquet``, ``case_reviews.parquet``).  Jobs that write
outputs put them in a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""
