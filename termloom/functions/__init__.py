"""Column expressions. None of them shuffles or starts a job."""
