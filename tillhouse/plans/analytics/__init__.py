"""Analytics jobs for business questions that the gold tables do not cover."""
