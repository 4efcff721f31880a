FROM ${keyed_flow_batches}
