"""Readers for survey files, the review database and the comment API, plus their common record schema."""
