"""cadence: Spark jobs for music play-activity logs.

Raw player events are cleaned, collapsed into listening sessions, counted per
listener and day, enriched with calendar and rolling features, summarized,
tested for weekday/weekend differences and used to train weekend classifiers.
Every step is a DataFrame-in, DataFrame-out function so the pieces compose with
``DataFrame.transform`` and run unchanged over one series or millions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
