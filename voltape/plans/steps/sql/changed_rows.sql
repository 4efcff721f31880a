FROM ${changed_flow_batches}
