SELECT * EXCLUDE (batch_id) FROM ${changed_flow_batches}
