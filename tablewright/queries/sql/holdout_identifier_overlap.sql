-- Which applicants are also among the borrowers.
WITH applicants AS (
    SELECT borrower_ref, count(DISTINCT application_id) AS n_applications
    FROM applications
    WHERE borrower_ref IS NOT NULL
    GROUP BY ALL
), borrowers AS (
    SELECT borrower_ref, count(DISTINCT loan_id) AS n FROM loans GROUP BY ALL
)
SELECT borrower_ref, n_applications, coalesce(n, 0) AS n_loans, n_loans > 0 AS seen_in_training
FROM applicants
LEFT JOIN borrowers USING (borrower_ref)
