-- Each application's broker and job, unless they are rare among the loans.
SELECT DISTINCT
    application_id,
    revision,
    IF(broker_code IN (
        SELECT broker_code FROM loans GROUP BY ALL
        HAVING 100 * count(*) >= (SELECT count(broker_code) FROM loans)
    ), broker_code, 'rare_category') AS broker_group,
    IF(job_title IN (
        SELECT job_title FROM loans GROUP BY ALL
        HAVING 100 * count(*) >= (SELECT count(job_title) FROM loans)
    ), job_title, 'rare_category') AS job_group
FROM applications
