"""Readers that decode, deduplicate and type raw inputs."""
