"""Tests for grantlake."""
