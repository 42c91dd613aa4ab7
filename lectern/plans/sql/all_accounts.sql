-- The exported accounts as they are (DuckDB).
SELECT _id, username, password, userType FROM accounts
