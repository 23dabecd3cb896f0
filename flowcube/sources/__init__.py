"""Readers and writers: raw flows, scores, alerts, model registry, stored tables."""
