SELECT id, login_name, user_level, birthday, gender, seq AS version_seq FROM latest_users
