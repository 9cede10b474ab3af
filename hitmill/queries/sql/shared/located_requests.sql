WITH records AS ${shared/typed_requests}
FROM ${shared/request_parts}
