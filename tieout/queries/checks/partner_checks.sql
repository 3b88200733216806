SELECT *
FROM checks_ignoring_exceptions
SEMI JOIN exception_filter USING (folder, customer)
