"""Tests for the quaymark library."""
