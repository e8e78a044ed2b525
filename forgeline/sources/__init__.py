"""Readers that turn raw exports into typed history tables."""
