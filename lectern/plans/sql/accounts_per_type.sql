SELECT userType, count(*) AS accounts FROM accounts GROUP BY userType
