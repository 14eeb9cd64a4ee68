"""Query plan helpers for the operators: staging, skew-resistant joins and distributed ordering."""
