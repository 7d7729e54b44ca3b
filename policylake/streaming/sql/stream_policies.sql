SELECT * FROM load_policies
