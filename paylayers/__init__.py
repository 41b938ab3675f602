"""paylayers: a PySpark medallion job for keyed JSON payment events.

It lands raw messages (bronze), parses them against a fixed schema, quarantines invalid ones,
types event times (silver), mirrors payloads to CSV and rolls them up per key and event-time
window (gold), in batch and in Structured Streaming, plus analytics over those layers.
"""

__version__ = "0.1.0"
