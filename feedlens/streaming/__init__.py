"""Structured Streaming jobs over the message log and the landed payloads.

Every job follows its source from a checkpoint, so a stop and a restart neither repeat nor
skip input. Sinks that receive changed rows write each micro-batch under its batch id,
replacing that folder on a retry, so a replayed batch leaves the output unchanged.
"""
