"""vitalspark: a Spark-native warehouse for health-plan patient, claim and encounter feeds.

Layers: raw landing lines are null-normalised and hashed into Bronze, validated
against declarative record contracts into Silver (keyed upserts for claims and
encounters, versioned history for patients), modelled into a Gold star schema,
and reported through grouped views, measures and load-health views.
"""

__version__ = "0.1.0"
