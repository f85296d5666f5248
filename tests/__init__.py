"""Tests for clicktide."""
