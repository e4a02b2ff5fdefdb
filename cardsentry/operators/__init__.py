"""DataFrame -> DataFrame stages: per-card statistics, rules, features, split,
oversampling, classifier, reports, profiles and sketches."""
