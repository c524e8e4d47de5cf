"""Readers for the floor logs: batch and streaming, always with declared schemas."""

from pitboss.sources.logs import (
    bet_scan,
    card_scan,
    read_log,
    stream_log,
    with_default_table,
)

__all__ = ["bet_scan", "card_scan", "read_log", "stream_log", "with_default_table"]
