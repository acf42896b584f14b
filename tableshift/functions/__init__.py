"""Column expressions: time shifts, NULL recoding, flag inversion, text keys."""
