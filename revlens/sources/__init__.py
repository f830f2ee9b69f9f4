"""Readers for the landed inputs."""
