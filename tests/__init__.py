"""Tests for the nightrate library."""
