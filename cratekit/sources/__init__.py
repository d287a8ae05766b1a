"""Readers for the raw order and invoice inputs."""
