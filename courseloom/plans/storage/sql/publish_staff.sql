SELECT * FROM db_staff
