-- A gap-free index of the loan rows in order of issue.
SELECT row_number() OVER (ORDER BY issued_at NULLS LAST, loan_id) - 1 AS row_index, loan_id
FROM loans
