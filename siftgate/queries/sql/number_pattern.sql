-- Expression: what text must look like to be read as a double.
'\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*'
