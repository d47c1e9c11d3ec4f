"""Notice templates for common licences, as (SPDX identifier, template text) pairs."""

#: The identifier for "All rights reserved." Open licences often include this phrase in their copyright line too.
PROPRIETARY = "LicenseRef-Proprietary"

# The names a notice may use for each licence.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0-only": ["the GNU General Public License, version 2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
}
# Openings without a subject are similar enough to match notices with any short subject, such as "This project".
_NOTICE_OPENINGS = [
    "This work is licensed under",
    *(
        f"{prefix}{verb} under"
        for verb in ("licensed", "released", "distributed", "available")
        for prefix in ("", "is ")
    ),
]

# Grant clauses and standard file headers, as published in the licences.
_PARAGRAPHS = [
    (PROPRIETARY, "All rights reserved."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    (
        "GPL-2.0-or-later",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version.""",
    ),
    (
        "GPL-3.0-or-later",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ),
    (
        "Apache-2.0",
        """2. Grant of Copyright License. Subject to the terms and conditions of this License, each Contributor hereby
        grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to
        reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work
        and such Derivative Works in Source or Object form.""",
    ),
    (
        "GPL-2.0-only",
        """0. This License applies to any program or other work which contains a notice placed by the copyright holder
        saying it may be distributed under the terms of this General Public License. The "Program", below, refers to any
        such program or work, and a "work based on the Program" means either the Program or any derivative work under
        copyright law: that is to say, a work containing the Program or a portion of it, either verbatim or with
        modifications and/or translated into another language. (Hereinafter, translation is included without limitation
        in the term "modification".) Each licensee is addressed as "you".""",
    ),
    (
        "GPL-3.0-only",
        """The GNU General Public License is a free, copyleft license for software and other kinds of works.""",
    ),
    (
        "LGPL-3.0-only",
        """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of
        the GNU General Public License, supplemented by the additional permissions listed below.""",
    ),
    (
        "AGPL-3.0-only",
        """The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,
        specifically designed to ensure cooperation with the community in the case of network server software.""",
    ),
    (
        "LGPL-2.1-or-later",
        """This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at
        your option) any later version.""",
    ),
    (
        "LGPL-3.0-or-later",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    ),
    (
        "AGPL-3.0-or-later",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    ),
    (
        "CC0-1.0",
        """2. Waiver. To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby
        overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's
        Copyright and Related Rights and associated claims and causes of action, whether now known or unknown (including
        existing as well as future claims and causes of action), in the Work (i) in all territories worldwide, (ii) for
        the maximum duration provided by applicable law or treaty (including future time extensions), (iii) in any
        current or future medium and for any number of copies, and (iv) for any purpose whatsoever, including without
        limitation commercial, advertising or promotional purposes (the "Waiver"). Affirmer makes the Waiver for the
        benefit of each member of the public at large and to the detriment of Affirmer's heirs and successors, fully
        intending that such Waiver shall not be subject to revocation, rescission, cancellation, termination, or any
        other legal or equitable action to disrupt the quiet enjoyment of the Work by the public as contemplated by
        Affirmer's express Statement of Purpose.""",
    ),
    (
        "CC0-1.0",
        """To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby overtly,
        fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright
        and Related Rights and associated claims and causes of action, whether now known or unknown (including existing
        as well as future claims and causes of action), in the Work (i) in all territories worldwide, (ii) for the
        maximum duration provided by applicable law or treaty (including future time extensions), (iii) in any current
        or future medium and for any number of copies, and (iv) for any purpose whatsoever, including without limitation
        commercial, advertising or promotional purposes (the "Waiver").""",
    ),
    (
        "GPL-2.0-only",
        """This License applies to any program or other work which contains a notice placed by the copyright holder
        saying it may be distributed under the terms of this General Public License.""",
    ),
    (
        "MPL-2.0",
        """Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license: (a) under intellectual
        property rights (other than patent or trademark) Licensable by such Contributor to use, reproduce, make
        available, modify, display, perform, distribute, and otherwise exploit its Contributions, either on an
        unmodified basis, with Modifications, or as part of a Larger Work; and (b) under Patent Claims of such
        Contributor to make, use, sell, offer for sale, have made, import, and otherwise transfer either its
        Contributions or its Contributor Version.""",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
    ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Full texts of the short licences, plus the clauses that distinguish the BSD variants, whose grant is identical.
_LICENSE_TEXTS = [
    ("BSD-2-Clause", _BSD_TERMS),
    ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE}"),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    (
        "Unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws,
        the author or authors of this software dedicate any and all copyright interest in the software to the public
        domain. We make this dedication for the benefit of the public at large and to the detriment of our heirs and
        successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all present and
        future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
]

# Creative Commons grants differ only by name. All six are listed so none is misclassified as a more permissive one.
_CC_GRANT = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
    conditions of this Creative Commons {} 4.0 International Public License ("Public License"). To the extent this
    Public License may be interpreted as a contract, You are granted the Licensed Rights in consideration of Your
    acceptance of these terms and conditions, and the Licensor grants You such rights in consideration of benefits the
    Licensor receives from making the Licensed Material available under these terms and conditions."""
_CC_VARIANTS = {
    "CC-BY-4.0": "Attribution",
    "CC-BY-SA-4.0": "Attribution-ShareAlike",
    "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (license_id, f"{opening} {name}.")
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for opening in _NOTICE_OPENINGS
    ),
    *_PARAGRAPHS,
    *_LICENSE_TEXTS,
    *(
        (license_id, _CC_GRANT.format(variant))
        for license_id, variant in _CC_VARIANTS.items()
    ),
)
