"""The warehouse and analytic jobs, each a composition of operators."""
