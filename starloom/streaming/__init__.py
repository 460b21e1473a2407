"""Structured Streaming jobs that incrementally update warehouse tables.

No job uses an event-time watermark, because late-arriving rows must never be dropped. Each
function starts its query and returns it.
"""
