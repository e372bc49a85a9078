"""Reusable DataFrame transformations.

Operators work on *events*: rows with ``id``, ``event_ts``, ``payload`` (JSON text) and ``seq``,
any orderable value that breaks ties between equal timestamps. Operators that use arrival time
also require ``arrived_at``.
"""
