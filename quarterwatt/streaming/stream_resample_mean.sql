SELECT * FROM {resample_mean}
