WITH ${column_pairs}
SELECT col_a, col_b, n, r, (abs(r) > 0.8) IS TRUE AS collinear FROM pairs
