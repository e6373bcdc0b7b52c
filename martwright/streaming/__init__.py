"""Structured Streaming jobs that incrementally update warehouse tables from the landing feeds.

No job uses a watermark, because records can arrive weeks late and must not be dropped. State that
grows with data volume is therefore stored in tables; the state store holds only daily aggregates.
"""
