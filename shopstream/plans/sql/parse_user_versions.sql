SELECT seq, row_index, id, login_name, user_level, birthday, gender, arrival_ts FROM user_versions
