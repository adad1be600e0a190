SELECT * FROM repeat_offenders
