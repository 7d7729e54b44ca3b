"""Tests for policylake. All personal data, IDs and malformed text in these tests are synthetic."""
