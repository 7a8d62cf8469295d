"""DataFrame operators: cleaning, turnaround detection, matching, plan features, weather,
stay statistics, feature preparation, evaluation and shuffles."""
