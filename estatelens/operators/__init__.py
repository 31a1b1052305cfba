"""DataFrame -> DataFrame operators: derived columns, segment, seasonal and
settlement aggregates, rankings, change-feed analysis, quality checks,
sketches and models."""
