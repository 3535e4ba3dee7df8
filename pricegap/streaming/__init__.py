"""Continuous versions of the bronze and silver jobs on Structured Streaming."""
from pricegap.streaming.live import live_opportunities

__all__ = ["live_opportunities"]
