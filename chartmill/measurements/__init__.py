"""Observation analytics: numeric readings over time and observations per visit."""
