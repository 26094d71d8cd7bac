"""Reusable DataFrame operators: latest versions, sequential keys, type-2 history,
point-in-time lookups, checks, episodes, clusters, sampling and sketches."""
